"""NumPy routines for nearest-neighbour search: k-d trees, bounding boxes and per-task search.

A point is a row of doubles with NaN for missing values. Its first `LABELS` entries are group keys
and must match exactly; the rest are coordinates. Donors are the points being searched. Distances
are squared Euclidean, optionally averaged over the axes present in both points.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

LABELS = 2
LEAF_ROWS = 128
# Leaf size does not affect exact search results, and a few large leaves are faster to filter.
EXACT_LEAF_ROWS = 512
# Exact search can therefore build its tree from a 1-in-N sample. All donors are still searched.
DONORS_PER_SAMPLE_ROW = 4
# Batch size for building and emitting matches and follow-up leaf visits.
PIECE_ROWS = 8_192
PAIRS_PER_STEP = 1 << 18
# Queries per matrix product with a leaf, sized to fit in the CPU cache.
PRODUCT_ROWS = 128
# The candidate filter never overestimates a sum of squares, and underestimates it by less than
# twice this fraction of the points' squared norms. Its inputs are clipped to prevent overflow.
SIFT_ERROR = 1e-12
SIFT_LIMIT = 1e140
# A leaf's k-th smallest distance is bounded using the minima of this many times k donor chunks.
STRETCHES_PER_NEIGHBOUR = 4
# Distances are rounded to this many decimals so that floating-point noise does not break ties.
DECIMALS = 8
# Cells are split on this many axes; another axis is used only if it is wider by the factor below.
CELL_AXES = 2
NEW_AXIS_HANDICAP = 8
# Duplicates may fill a cell to this multiple of its target size before they force a split.
OVERFILL = 2
# This many times k donors are enough to give a tight search radius.
AMPLE_SUPPLY = 100


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree rooted at node 0.

    A point goes to `child + 1` if its value on `axis` exceeds `cut`, otherwise to `child`. Leaves
    have `child` 0. Points missing an axis are split off before any value split on that axis.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def into_cells(
        cls,
        points: np.ndarray,
        leaf_rows: int,
        copies: np.ndarray | int = 1,
        by_bulk: bool = False,
    ) -> Self:
        """Build a tree optimised for leaves that are expensive to visit.

        A query must visit one leaf per missing-value pattern in the split axes, so the tree uses
        few axes and partitions points by those patterns before splitting on values.
        """
        return cls.through(
            points, leaf_rows, few_axes=True, copies=copies, by_bulk=by_bulk
        )

    @classmethod
    def through(
        cls,
        points: np.ndarray,
        leaf_rows: int,
        few_axes: bool = False,
        copies: np.ndarray | int = 1,
        by_bulk: bool = False,
    ) -> Self:
        """Build a tree by splitting until each leaf has at most `leaf_rows` distinct points.

        `copies` is the row count of each point. A node is also split if its total row count
        exceeds `OVERFILL * leaf_rows`.
        """
        node_rows = [np.arange(len(points))]
        nodes = []
        copies = np.broadcast_to(copies, len(points))
        for rows in node_rows:
            is_oversized = (
                len(rows) > leaf_rows or copies[rows].sum() > OVERFILL * leaf_rows
            )
            split = (
                _find_best_split(points[rows], few_axes, by_bulk)
                if is_oversized
                else None
            )
            nodes.append((*split, len(node_rows)) if split else (0, 0.0, 0))
            if split:
                right_mask = points[rows, split[0]] > split[1]
                node_rows += [rows[~right_mask], rows[right_mask]]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        node = np.zeros(len(points), dtype=int)
        while len(rows := np.flatnonzero(self.child[node])):
            parent = node[rows]
            node[rows] = self.child[parent] + (
                points[rows, self.axis[parent]] > self.cut[parent]
            )
        return node


def _find_best_split(
    points: np.ndarray, few_axes: bool, by_bulk: bool
) -> tuple[int, float] | None:
    """Choose a split: on group keys first, then on the axis with the widest trimmed range.

    Outliers add slightly to an axis's spread. With `by_bulk`, they count only if every
    coordinate's trimmed range is zero.
    """
    sorted_values = np.sort(points.T)
    last = np.count_nonzero(~np.isnan(sorted_values), axis=1) - 1
    quantile_idx = np.stack([0 * last, last // 8, last - last // 8, last], axis=1)
    mins, lower, upper, maxs = np.take_along_axis(sorted_values, quantile_idx, axis=1).T
    spread = np.fmax(upper - lower + (maxs - mins) / 1024, 0)
    spread[:LABELS] = np.where(spread[:LABELS] > 0, np.inf, 0)
    if by_bulk and (upper > lower)[LABELS:].any():
        spread[LABELS:] = np.fmax(upper - lower, 0)[LABELS:]
    has_missing = (last >= 0) & (last < len(points) - 1)
    scores = spread
    if few_axes:
        n_resolved_axes = np.count_nonzero((last < 0) | (~has_missing & (spread > 0)))
        weights = (
            (1 / NEW_AXIS_HANDICAP, 1) if n_resolved_axes >= CELL_AXES else (1, 1e-9)
        )
        scores = spread * np.where(has_missing, *weights)
    axis = int(np.argmax(scores if spread.any() else has_missing))
    if has_missing[axis]:
        return axis, -np.inf
    if not spread[axis]:
        return None
    last_below_max = np.searchsorted(sorted_values[axis], maxs[axis]) - 1
    return axis, sorted_values[axis, min(last[axis] // 2, last_below_max)]


@dataclass(frozen=True)
class BoundingBoxes:
    """The bounding box and per-axis non-missing counts of the donors under each node."""

    child: np.ndarray
    low: np.ndarray
    high: np.ndarray
    holders: np.ndarray
    averaged: bool

    @classmethod
    def from_leaves(
        cls, tree: KdTree, leaves: np.ndarray, extents: list, averaged: bool
    ) -> Self:
        """Merge the non-empty leaves' `extents` (per-axis minima, maxima and counts) bottom-up."""
        shape = (len(tree.child), extents[0].shape[1])
        low = np.full(shape, np.nan)
        high = np.full(shape, np.nan)
        counts = np.zeros(shape)
        low[leaves], high[leaves], counts[leaves] = extents
        for node in np.flatnonzero(tree.child)[::-1]:
            left = tree.child[node]
            low[node] = np.fmin(low[left], low[left + 1])
            high[node] = np.fmax(high[left], high[left + 1])
            counts[node] = counts[left] + counts[left + 1]
        # A missing donor value contributes zero distance, so the box is unbounded on that axis.
        has_missing = counts < counts[:, :1]
        low[has_missing], high[has_missing] = -np.inf, np.inf
        return cls(tree.child, low, high, counts, averaged)

    def bound(
        self, node: int | np.ndarray, points: np.ndarray, target_axes: np.ndarray
    ) -> np.ndarray:
        """Return a strict lower bound on the distance to a node's donors; NaN if none qualify."""
        delta = self.low[node] - points
        np.fmax(np.fmax(delta, points - self.high[node], out=delta), 0, out=delta)
        total = np.einsum("ij,ij->i", delta[:, LABELS:], delta[:, LABELS:])
        if self.averaged:
            shared = ~np.isnan(points) & (self.holders[node] > 0)
            total = _mean(
                total, shared.astype(float) @ (np.arange(points.shape[1]) >= LABELS)
            )
        is_eligible = self.holders[node, target_axes] > 0
        for axis in range(LABELS):
            is_eligible &= delta[:, axis] == 0
        return np.where(is_eligible, total * (1 - 1e-12) - 10.0**-DECIMALS, np.nan)

    def home(
        self,
        points: np.ndarray,
        target_axes: np.ndarray,
        k: int,
        fewest_axes_first: bool = False,
    ) -> np.ndarray:
        """Choose a nearby starting leaf for each query, preferring one with at least `k` donors.

        Donors missing a wide axis tend to be the nearest, so `fewest_axes_first` favours them on
        ties if there are enough of them.
        """
        node = np.zeros(len(points), dtype=int)
        while len(rows := np.flatnonzero(self.child[node])):
            left, targets = self.child[node[rows]], target_axes[rows]
            counts = [self.holders[left + side, targets] for side in (0, 1)]
            bounds = [self.bound(left + side, points[rows], targets) for side in (0, 1)]
            penalty = [
                2 * np.isnan(bounds[side]) + (counts[side] < k) for side in (0, 1)
            ]
            prefer_left = fewest_axes_first & (counts[0] >= AMPLE_SUPPLY * k)
            tie_breaker = (counts[1] > counts[0]) & ~prefer_left
            nearer = np.where(
                bounds[0] == bounds[1], tie_breaker, bounds[1] < bounds[0]
            )
            node[rows] = left + np.where(
                penalty[0] == penalty[1], nearer, penalty[1] < penalty[0]
            )
        return node

    def within(
        self, points: np.ndarray, target_axes: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        """Return a 2 x N array of (query, leaf) pairs whose box is within the query's radius."""
        return np.hstack(
            [np.empty((2, 0), dtype=int), *self.reached(points, target_axes, radius)]
        )

    def reached(
        self, points: np.ndarray, target_axes: np.ndarray, radius: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the `within` pairs in batches of at most `PIECE_ROWS`, regardless of leaf count."""
        stack = [(rows, np.zeros_like(rows)) for rows in pieces(np.arange(len(points)))]
        pairs = np.empty((2, 0), dtype=int)
        while stack:
            rows, node = stack.pop()
            in_radius = (
                self.bound(node, points[rows], target_axes[rows]) <= radius[rows]
            )
            left = self.child[node]
            pairs = np.hstack(
                [pairs, np.stack([rows, node])[:, in_radius & (left == 0)]]
            )
            if pairs.shape[1] >= PIECE_ROWS:
                yield pairs[:, :PIECE_ROWS]
                pairs = pairs[:, PIECE_ROWS:]
            descend = in_radius & (left > 0)
            rows, node = np.tile(rows[descend], 2), np.append(
                left[descend], left[descend] + 1
            )
            stack += zip(pieces(rows), pieces(node), strict=True)
        if pairs.size:
            yield pairs


def pieces(rows: np.ndarray) -> list[np.ndarray]:
    """Split the rows into consecutive batches of at most `PIECE_ROWS`."""
    return _split_into_batches(rows, PIECE_ROWS)


def _split_into_batches(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _mean(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        return total / count


def _nearness(queries: np.ndarray, donors: np.ndarray, averaged: bool) -> np.ndarray:
    """Return row-wise squared distances between queries and donors, or NaN where undefined."""
    total = np.zeros(len(queries))
    squares = np.square(queries - donors).T[LABELS:]
    for term in np.fmax(squares, 0):
        total += term
    if averaged:
        n_missing = (np.isnan(queries) | np.isnan(donors)).sum(axis=1)
        total = _mean(total, len(squares) - n_missing)
    return np.where(total < 2.0**53, total.round(DECIMALS), total)


class _CandidateFilter:
    """Prunes most query-donor pairs with one matrix product, never dropping a true neighbour.

    Over the axes present in both points, `(q - d)**2` is expanded to `q*q*1 - 2*q*d + 1*d*d`.
    Axes with no missing values share one term for all their `q*q` and one for all their `d*d`.
    Axes missing from all queries or all donors are skipped.
    """

    def __init__(
        self,
        queries: np.ndarray,
        target_axes: np.ndarray,
        donors: np.ndarray,
        averaged: bool,
    ):
        self._wanted = target_axes
        self._averaged = averaged
        self._query_labels = queries[:, :LABELS]
        self._donors = donors
        missing_rates = np.maximum(
            np.isnan(queries).mean(axis=0), np.isnan(donors).mean(axis=0)
        )
        self._axes = LABELS + np.flatnonzero(missing_rates[LABELS:] < 1)
        self._has_gaps = missing_rates[self._axes] > 0
        present, values, squares, self._slack = self._terms(queries)
        self._asking = np.hstack([squares, -2 * values, present]).copy(order="C")
        self._n_axes = present.copy(order="C")
        self._n_axes[:, -1] = np.count_nonzero(~self._has_gaps)

    def _terms(self, points: np.ndarray) -> tuple[np.ndarray, ...]:
        values = points[:, self._axes]
        present = ~np.isnan(values)
        values = np.where(present, values, 0).clip(-SIFT_LIMIT, SIFT_LIMIT)
        squares = (1 - SIFT_ERROR) * values**2
        sq_norms = squares.sum(axis=1)
        error_bounds = np.where(
            sq_norms < SIFT_LIMIT**2 / 2, 2 * SIFT_ERROR * sq_norms, np.inf
        )
        present = np.column_stack([present[:, self._has_gaps], np.ones(len(points))])
        squares = np.column_stack(
            [squares[:, self._has_gaps], squares @ ~self._has_gaps]
        )
        return present, values, squares, error_bounds

    def pairs(
        self, query_rows: np.ndarray, donor_rows: np.ndarray, radius: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate index pairs covering each query's `k` nearest donors in its radius."""
        donors = self._donors[donor_rows]
        present, values, squares, error_bounds = self._terms(donors)
        donor_terms = np.vstack([present.T, values.T, squares.T])
        has_axis = ~np.isnan(donors.T.copy())
        labels = donors[:, :LABELS]
        tie_tol = 2 * 10.0**-DECIMALS
        mixed_groups = (labels != labels[0]).any() or (
            self._query_labels[query_rows] != labels[0]
        ).any()
        for rows in _split_into_batches(
            query_rows, max(PAIRS_PER_STEP // len(donor_rows), 1)
        ):
            limit = np.minimum(radius[rows, None], 1e300) * (1 + SIFT_ERROR) + tie_tol
            query_terms = self._asking.take(rows, axis=0)
            if self._averaged:
                query_terms[:, : present.shape[1]] -= limit * self._n_axes[rows]
            else:
                query_terms[:, present.shape[1] - 1] -= limit[:, 0]
            mask = np.vstack(
                [
                    batch @ donor_terms < 0
                    for batch in _split_into_batches(query_terms, PRODUCT_ROWS)
                ]
            )
            # Most queries have no donor within their radius, so drop them early.
            active = np.flatnonzero(mask.any(axis=1))
            rows, mask = rows[active], mask[active]
            mask &= has_axis[self._wanted[rows]]
            for axis in range(LABELS if mixed_groups else 0):
                mask &= np.equal.outer(self._query_labels[rows, axis], labels[:, axis])
            n_candidates = np.add.reduce(mask.view(np.uint8), axis=1, dtype=np.uint32)
            if len(to_prune := np.flatnonzero(n_candidates > 2 * k)):
                lower_bounds = self._asking[rows[to_prune]] @ donor_terms
                if self._averaged:
                    lower_bounds = _mean(
                        lower_bounds, self._n_axes[rows[to_prune]] @ present.T
                    )
                lower_bounds = np.where(mask[to_prune], lower_bounds, np.inf)
                kth = (
                    _kth_smallest_upper_bound(lower_bounds, k)
                    + self._slack[rows[to_prune]]
                )
                mask[to_prune] &= (
                    lower_bounds <= (kth + error_bounds.max() + tie_tol)[:, None]
                )
            query, donor = np.divmod(np.flatnonzero(mask), len(donor_rows))
            if len(query):
                yield rows[query], donor_rows[donor]


def _kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a tight upper bound on each row's k-th smallest value, using per-chunk minima."""
    starts = np.arange(
        0, values.shape[1], max(values.shape[1] // (STRETCHES_PER_NEIGHBOUR * k), 1)
    )
    return np.sort(np.minimum.reduceat(values, starts, axis=1))[:, k - 1]


def nearest_in_block(
    queries: np.ndarray,
    target_axes: np.ndarray,
    radius: np.ndarray,
    donors: np.ndarray,
    k: int,
    averaged: bool,
    reach: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's `k` nearest donors within its radius that have a value on its target axis.

    Returns donor row indices (padded with -1) and distances, breaking ties by lowest index.
    Boxes beyond `reach` times the current k-th distance are pruned, so `reach=1` is exact.
    """
    if not len(donors):
        return np.full((len(queries), k), -1), np.repeat(radius[:, None], k, axis=1)
    # Deduplicate queries so that each is searched only once.
    keys = np.column_stack([queries, target_axes, radius])
    key_bytes = (
        np.ascontiguousarray(keys).view(f"V{keys.itemsize * keys.shape[1]}").ravel()
    )
    _, unique_idx, inverse_idx = np.unique(
        key_bytes, return_index=True, return_inverse=True
    )
    queries, target_axes, radius = (
        queries[unique_idx],
        target_axes[unique_idx],
        radius[unique_idx],
    )

    tree = (
        KdTree.through(donors, LEAF_ROWS) if reach < 1 else _build_sampled_tree(donors)
    )
    leaf_ids = tree.leaf_of(donors)
    rows_by_leaf = group_indices_by_value(leaf_ids)
    boxes = BoundingBoxes.from_leaves(tree, *_leaf_extents(donors, leaf_ids), averaged)
    # Complex numbers sort by real part, then imaginary part: here by distance, then donor index.
    top_k = np.repeat(radius[:, None] + 1j * len(donors), k, axis=1)
    prefilter = _CandidateFilter(queries, target_axes, donors, averaged)

    def scan_leaf(node: int, query_rows: np.ndarray) -> None:
        if not len(query_rows):
            return
        for query, donor in prefilter.pairs(
            query_rows, rows_by_leaf[node], top_k.real[:, -1], k
        ):
            is_first = np.append(True, query[1:] != query[:-1])
            starts = np.flatnonzero(is_first)
            row = is_first.cumsum() - 1
            col = k + np.arange(len(query)) - starts[row]
            merged = np.full((len(starts), col.max() + 1), complex(np.inf, np.inf))
            merged[:, :k] = top_k[query[starts]]
            merged[row, col] = (
                _nearness(queries[query], donors[donor], averaged) + 1j * donor
            )
            top_k[query[starts]] = np.sort(merged, kind="stable")[:, :k]

    # Scan one leaf to get an initial radius. Exact queries that already have one skip this step.
    start_leaf = np.full(len(queries), -1)
    init_rows = np.flatnonzero(np.isinf(radius) | (reach < 1))
    start_leaf[init_rows] = boxes.home(queries[init_rows], target_axes[init_rows], k)
    for node, indices in group_indices_by_value(start_leaf[init_rows]).items():
        scan_leaf(node, init_rows[indices])
    # Traverse with transposed points so NumPy works on long contiguous runs. Siblings share a copy.
    stack = [(0, np.arange(len(queries)), queries.T.copy())]
    while stack:
        node, rows, coords = stack.pop()
        bounds = boxes.bound(node, coords.T, target_axes[rows])
        active = np.flatnonzero(bounds <= reach * top_k.real[:, -1][rows])
        rows = rows[active]
        if not (left := tree.child[node]):
            scan_leaf(node, rows[start_leaf[rows] != node])
        elif len(rows):
            coords = coords.take(active, axis=1, mode="wrap")
            stack += [(left + 1, rows, coords), (left, rows, coords)]
    top_k = np.sort(top_k)[inverse_idx]
    return np.where(top_k.imag < len(donors), top_k.imag, -1).astype(int), top_k.real


def _build_sampled_tree(donors: np.ndarray) -> KdTree:
    is_sampled = (
        np.random.default_rng(0).integers(DONORS_PER_SAMPLE_ROW, size=len(donors)) == 0
    )
    return KdTree.through(donors[is_sampled], EXACT_LEAF_ROWS // DONORS_PER_SAMPLE_ROW)


def _leaf_extents(
    points: np.ndarray, leaf_ids: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the non-empty leaves and their per-axis minima, maxima and non-missing counts."""
    rows_by_leaf = group_indices_by_value(leaf_ids)
    extents = [
        (
            np.fmin.reduce(coords, 1),
            np.fmax.reduce(coords, 1),
            (~np.isnan(coords)).sum(axis=1),
        )
        for coords in (points[rows].T.copy() for rows in rows_by_leaf.values())
    ]
    return np.array(list(rows_by_leaf)), list(map(np.array, zip(*extents, strict=True)))


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the row indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:]), strict=False))
