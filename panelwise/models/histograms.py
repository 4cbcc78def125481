"""Blocks of binned training rows and per-task aggregation of residual histograms.

A block holds rows with the same label: their `bins` (one byte per feature and row), their current
`margin`, and the `offered` row-sampling bitmask (one bit per tree). A tree is represented by its
splits, `(node, feature, last left bin, left child)` with parents first, and its node values.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 100_000
# Accumulate histograms in batches small enough to fit in the CPU cache.
HISTOGRAM_BATCH_ROWS = 16_000
TREES_PER_WORD = 16
# Indices of the per-bin statistics. `SQUARES` is only needed per node, so it uses the first bin.
ROWS, POSITIVES, RESIDUALS, SQUARES = range(4)

Splits = Sequence[tuple[int, int, int, int]]
Tree = tuple[Splits, np.ndarray]


def bin_edges(
    values: np.ndarray, weights: np.ndarray, expected: float, n_bins: int
) -> np.ndarray:
    """Compute edges that split a sample into bins of roughly equal weight, matching MLlib.

    Any `expected` weight not covered by non-zero values is assigned to zero. A sample that exceeds
    the expected weight gets extra bins, up to the 256 that one byte can index.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected - weights.sum()) > np.finfo(float).eps * 100 * len(
        values
    ):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    edge_indices = []
    target = stride = expected / n_bins
    for i, (before, after) in enumerate(
        zip(cumulative_weights, cumulative_weights[1:])
    ):
        if abs(before - target) < abs(after - target):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices[:255]]


def to_blocks(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Convert a partition's rows to pickled blocks, independent of the input batch sizes."""
    for index, table in enumerate(_rebatch_tables(batches)):
        values, mask_words = (
            table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1).T
            for name in ("features", "offered")
        )
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, values)], np.uint8
        )
        labels = table["label"].to_numpy()
        for label in np.unique(labels).tolist():
            row_indices = np.flatnonzero(labels == label)
            block = {
                "origin": (
                    table["partition"][0].as_py(),
                    index * BLOCK_ROWS + len(table) // 2,
                ),
                "sign": 2.0 * label - 1,
                "weight": table["weight"][row_indices[0]].as_py(),
                "bins": bins.take(row_indices, axis=1),
                "n_bins": max(map(len, edges)) + 1,
                "offered": mask_words.take(row_indices, axis=1).astype(np.uint16),
                "margin": np.zeros(len(row_indices)),
                "n_trees": 0,
            }
            yield pa.record_batch({"block": [pickle.dumps(block)]})


def update_margins(block: dict, recent_trees: Sequence[Tree], n_trees: int) -> dict:
    """Return the block with margins for `n_trees` trees, applying any missing `recent_trees`."""
    margin = block["margin"].copy()
    buffer = np.empty_like(block["margin"])
    for splits, values in recent_trees[
        len(recent_trees) - (n_trees - block["n_trees"]) :
    ]:
        margin += values.take(
            _assign_nodes(block["bins"], splits), out=buffer, mode="wrap"
        )
    return block | {"margin": margin, "n_trees": n_trees}


def drop_used_sample_bits(block: dict) -> dict:
    """Drop the `offered` mask words of completed trees to avoid reading them at every level."""
    n_used = block["n_trees"] // TREES_PER_WORD
    mask_words = enumerate(block["offered"])
    return block | {"offered": [None if i < n_used else word for i, word in mask_words]}


def sum_blocks(
    blocks: Iterable[tuple[int, dict]], asked: dict
) -> Iterable[tuple[int, np.ndarray]]:
    """Sum `_compute_histograms` over the blocks of each fit with a request in `asked`."""
    histograms = {}
    for fit_id, block in blocks:
        if fit_id in asked:
            histograms[fit_id] = histograms.get(fit_id, 0) + _compute_histograms(
                block, *asked[fit_id]
            )
    return histograms.items()


def _compute_histograms(
    block: dict,
    recent_trees: Sequence[Tree],
    n_trees: int,
    splits: Splits,
    nodes: list[int],
    unit: float,
) -> np.ndarray:
    """Compute histograms for `nodes` of the current tree, shaped (node, statistic, feature, bin).

    Sums are fixed-point multiples of `unit`, so totals do not depend on block aggregation order.
    """
    node_ids = _assign_nodes(block["bins"], splits)
    is_sampled = np.ones(len(node_ids), bool)
    if len(block["offered"]):
        word, bit = divmod(n_trees, TREES_PER_WORD)
        is_sampled = block["offered"][word] & (1 << bit) != 0
    ends = [len(node_ids)]
    if splits or len(block["offered"]):
        node_rows = [np.flatnonzero((node_ids == node) & is_sampled) for node in nodes]
        rows = np.concatenate(node_rows)
        ends = np.cumsum([len(idx) for idx in node_rows]).tolist()
        # All indices are in bounds; "wrap" is used only because it is NumPy's fastest take mode.
        selected = {
            name: block[name].take(rows, -1, mode="wrap") for name in ("bins", "margin")
        }
        block = block | selected
    sign = block["sign"]
    margin = update_margins(block, recent_trees, n_trees)["margin"]
    # The first tree fits the signed labels; later trees fit the negative gradient of the deviance.
    with np.errstate(over="ignore"):
        odds = np.exp(np.multiply(margin, 2 * sign, out=margin), out=margin)
    residuals = np.divide(
        (4 if n_trees else 2) * sign, np.add(odds, 1, out=odds), out=odds
    )
    histograms = np.zeros((len(nodes), 4, len(block["bins"]), block["n_bins"]))
    for node_histogram, start, end in zip(histograms, [0, *ends], ends):
        bins = block["bins"][:, start:end]
        node_residuals = residuals[start:end]
        node_histogram[SQUARES, 0, 0] = np.square(node_residuals).sum()
        node_histogram[[ROWS, RESIDUALS]] = _count_and_sum(
            bins, node_residuals, block["n_bins"]
        )
    histograms[:, POSITIVES] = histograms[:, ROWS] * (sign > 0)
    histograms[:, RESIDUALS:] *= block["weight"] / unit
    return np.rint(histograms).astype(np.int64)


def _count_and_sum(bins: np.ndarray, values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the row count and sum of values for each feature and bin.

    Each row is encoded as a complex number, so one pass accumulates both count and sum. When there
    are more rows than bin pairs, features are processed two at a time using joint histograms.
    """
    sums = np.zeros((len(bins), n_bins), complex)
    increments = np.ones(min(len(values), HISTOGRAM_BATCH_ROWS), complex)
    n_paired = len(bins) // 2 * 2 if len(values) > n_bins**2 else 0
    joint_sums = np.zeros((n_paired // 2, n_bins, n_bins), complex)
    for start in range(0, len(values), HISTOGRAM_BATCH_ROWS):
        batch = bins[:, start : start + HISTOGRAM_BATCH_ROWS]
        increments = increments[: batch.shape[1]]
        increments.imag = values[start : start + HISTOGRAM_BATCH_ROWS]
        joint_bins = batch[:n_paired:2].astype(np.uint16)
        joint_bins *= n_bins
        joint_bins += batch[1:n_paired:2]
        for hist, indices in zip(
            [*joint_sums, *sums[n_paired:]], [*joint_bins, *batch[n_paired:]]
        ):
            np.add.at(hist.ravel(), indices.astype(np.intp), increments)
    sums[:n_paired:2], sums[1:n_paired:2] = joint_sums.sum(axis=2), joint_sums.sum(
        axis=1
    )
    return np.array([sums.real, sums.imag])


def _assign_nodes(bins: np.ndarray, splits: Splits) -> np.ndarray:
    dtype = np.min_scalar_type(2 * len(splits)).type
    if not splits:
        return np.zeros(bins.shape[1], dtype)
    return _route_to_leaves(
        dtype(0), bins, {parent: split for parent, *split in splits}
    )


def _route_to_leaves(
    node: np.integer, bins: np.ndarray, splits: dict
) -> np.ndarray | np.integer:
    """Return each row's leaf under `node`. Any unsigned wraparound cancels in the final addition."""
    if node not in splits:
        return node
    feature, threshold_bin, left = splits[node]
    left_leaf, right_leaf = (
        _route_to_leaves(type(node)(child), bins, splits) for child in (left, left + 1)
    )
    goes_right = (
        (bins[feature] > threshold_bin).view(np.uint8).astype(node.dtype, copy=False)
    )
    if left in splits or left + 1 in splits:
        goes_right *= right_leaf - left_leaf
    return np.add(goes_right, left_leaf, out=goes_right)


def _rebatch_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= BLOCK_ROWS:
            yield table[:BLOCK_ROWS]
            table = table[BLOCK_ROWS:]
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)
