"""A k-nearest-neighbour join for rows with missing values that avoids a cross join.

Donors are spatially partitioned into cells, with boundaries derived from a sample. A search then
takes two shuffles by cell, following Lu et al., "Efficient Processing of k Nearest Neighbor Joins
using MapReduce" (2012):

1. Each query probes its home cell. The k-th nearest donor there sets its search radius.
2. It probes the other cells whose bounding box intersects that radius, and the top k are kept.

No donor outside those cells can be nearer, so the sample affects the cost but never the result.
Groups are encoded as two extra axes: a skewed group is split across many cells, while small groups
share one.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import panelwise
from panelwise.functions.names import named, quoted
from panelwise.operators import donor_cells
from panelwise.operators.boxes import (
    LABELS,
    LEAF_ROWS,
    BoundingBoxes,
    nearest_in_block,
    pieces,
)
from panelwise.operators.donor_cells import DonorCells, hash_sample, meet
from panelwise.operators.lookup import is_broadcastable
from panelwise.operators.space import DistanceMetric
from panelwise.sources.storage import checkpoint, materialise

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(panelwise)

NEIGHBOURS = 5
EXACT = 1.0
# Prunes boxes beyond half the k-th distance, so no neighbour is over twice as far as the true one.
APPROXIMATE = 0.25

MAX_VIEWS = 16
# A view must save this many comparisons per donor. It also saves the associated cell probes.
VIEW_COST = 60

# Prefix for a query's pass-through columns. A single struct would be much slower, since Spark
# recomputes an Arrow batch's size after every appended row, traversing struct fields to do so.
_QUERY = "query"


class NeighbourIndex:
    """A reusable index for finding the `k` nearest donors, with ties broken by `key`.

    A `lasting` index is materialised in cell order, so a search reads only the cells it probes.
    `tags` are extra donor columns returned with `donor_id` in every match.
    """

    def __init__(
        self,
        donors: DataFrame,
        key: str,
        metric: DistanceMetric,
        k: int = NEIGHBOURS,
        lasting: bool = False,
        tags: Sequence[str] = (),
    ):
        self._space, self._k, self._tags = metric, k, tags
        n_donors = donors.count()
        # Donors that fit in one cell need no sampling, bounding boxes or second search phase.
        is_large = n_donors > donor_cells.CELL_ROWS
        self._views = _choose_views(donors, key, metric, n_donors) if is_large else []
        views_sql = (
            f"explode(array({', '.join(f'{view}L' for view in [0, *self._views])}))"
        )
        points_df = metric.place(
            donors, views_sql, named(key).alias("donor_id"), *map(named, tags)
        )
        deduplicate = self._thinned if is_large else self._without_spare_copies
        self._donors = deduplicate(points_df)
        self._cells = None
        if is_large:
            n_points = n_donors * (1 + len(self._views))
            self._cells = DonorCells(
                points_df, self._donors, metric, n_points, k, lasting
            )
            self._donors = self._cells.donors
        elif lasting:
            self._donors = materialise(self._donors)

    def search(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        target_col: str | None = None,
        carry: Sequence[str] = (),
        reach: float = EXACT,
        with_values: bool = True,
    ) -> DataFrame:
        """Return one row per query and nearest donor, ranked from 1 in `place`.

        `keys` identify a query row. The result contains them, the `carry` columns, `donor_id`, and
        the `squared_sum` of differences over `n_shared` coordinates. If `target_col` holds a
        coordinate name, only donors with that coordinate qualify, and it is returned as
        `donor_value`. Otherwise all coordinates are returned in the array `donor_values`. Set
        `with_values` to False to skip that work when neither is needed.
        """
        metric = self._space
        k = self._k
        coordinates = F.lit(list(self._space.coordinates))
        query_cols = {f"{_QUERY}_{i}": name for i, name in enumerate([*keys, *carry])}
        # Axis 0 is the group hash, which every donor has, so targeting it filters out nothing.
        target_axis = F.lit(0).cast("long")
        if target_col:
            target_axis = F.array_position(coordinates, F.col(target_col)) + LABELS - 1
        probes = metric.place(
            queries,
            self._view_of_query(),
            *(named(name).alias(alias) for alias, name in query_cols.items()),
            target_axis.alias("_wanted"),
            F.lit(math.inf).alias("_radius"),
        )
        task = _Task(
            metric,
            k,
            reach,
            whole_donors=with_values and target_col is None,
            tags=self._tags,
        )
        matches = (
            self._meet_in_two_steps(probes, task)
            if self._cells
            else self._meet(probes, task)
        )
        if not with_values:
            matches = matches.drop("donor_value")
        key_cols = list(query_cols)[: len(keys)]
        output_cols = [F.col(alias).alias(query_cols[alias]) for alias in query_cols]
        if target_col:
            name = F.get(coordinates, F.col("_wanted").cast("int") - LABELS)
            output_cols.insert(len(keys), name.alias(target_col))
        rank_window = Window.partitionBy(*key_cols, "_wanted").orderBy(
            "nearness", "donor_id"
        )
        return (
            matches.repartition(*key_cols)
            .withColumn("place", F.row_number().over(rank_window))
            .where(f"place <= {k}")
            .select(*output_cols, *matches.columns[len(query_cols) + 1 :], "place")
            .drop("nearness")
        )

    def _without_spare_copies(self, points_df: DataFrame) -> DataFrame:
        """Keep the first k duplicates of a point. The rest never match and are dropped map-side."""
        window_sql = (
            f"PARTITION BY {', '.join(self._space.fingerprints())} ORDER BY donor_id"
        )
        ranked = points_df.selectExpr("*", f"row_number() OVER ({window_sql}) AS _copy")
        return ranked.where(f"_copy <= {self._k}").drop("_copy")

    def _thinned(self, points_df: DataFrame) -> DataFrame:
        """Drop duplicates beyond the k-th. If few points have any, the rest shuffle only a hash."""
        point_hash = F.expr(self._space.fingerprints()[0])
        counts = points_df.groupBy(point_hash.alias("_mark")).count()
        frequent_hashes = checkpoint(
            counts.where(F.col("count") > self._k).select("_mark")
        )
        if not is_broadcastable(frequent_hashes.count(), width=4):
            return self._without_spare_copies(points_df)
        lookup_df = F.broadcast(frequent_hashes)
        join_condition = point_hash == F.col("_mark")
        rare_df, frequent_df = (
            points_df.join(lookup_df, join_condition, how) for how in ("anti", "semi")
        )
        return rare_df.union(self._without_spare_copies(frequent_df))

    def _view_of_query(self) -> str:
        """Build SQL to pick the view that masks the most coordinates, all null in the query."""
        view_sql = "0L"
        names = [quoted(name) for name in self._space.coordinates]
        for view in sorted(reversed(self._views), key=int.bit_count):
            masked_cols = [name for bit, name in enumerate(names) if view >> bit & 1]
            view_sql = (
                f"IF(coalesce({', '.join(masked_cols)}) IS NULL, {view}L, {view_sql})"
            )
        return view_sql

    def _meet_in_two_steps(self, probes: DataFrame, task: "_Task") -> DataFrame:
        home_probes = self._cells.send_home(probes, self._k)
        # The first phase returns both matches and follow-up probes; only probes have a `_cell`.
        first_phase = checkpoint(
            self._meet(home_probes, replace(task, regions=self._cells.regions))
        )
        probe_cols = [*home_probes.columns, "_home", "_reach"]
        next_probes = self._cells.send_onward(
            first_phase.where("_cell IS NOT NULL").select(probe_cols)
        )
        matches = first_phase.where("_cell IS NULL").drop(
            *probe_cols[len(_asking(probe_cols)) :]
        )
        return matches.union(self._meet(next_probes.select(home_probes.columns), task))

    def _meet(self, probes: DataFrame, task: "_Task") -> DataFrame:
        schema = task.schema(probes.schema, self._donors.schema)
        return meet(probes, self._donors, task, schema)


@dataclass(frozen=True)
class _Task:
    """The local neighbour search for one batch of probes against one cell.

    Returns matches and, given the bounding boxes of all `regions`, any follow-up probes.
    An outlier can probe every region, so both are emitted in chunks of a fixed maximum size.
    """

    space: DistanceMetric
    k: int
    reach: float
    whole_donors: bool
    regions: BoundingBoxes | None = None
    tags: Sequence[str] = ()

    def schema(self, probe_schema: StructType, donor_schema: StructType) -> StructType:
        donor_fields = [donor_schema[name] for name in ("donor_id", *self.tags)]
        value_ddl = (
            "donor_values array<double>" if self.whole_donors else "donor_value double"
        )
        match_fields = StructType.fromDDL(
            f"{value_ddl}, nearness double, squared_sum double, n_shared int"
        )
        query_fields = [probe_schema[name] for name in _asking(probe_schema.names)]
        probe_fields = [
            *probe_schema[len(query_fields) :],
            *StructType.fromDDL("_home long, _reach double"),
        ]
        return StructType(
            [
                *query_fields,
                *donor_fields,
                *match_fields,
                *(probe_fields if self.regions else []),
            ]
        )

    def __call__(self, probes: pa.Table, donors: pa.Table) -> Iterator[pa.Table]:
        metric, donors = self.space, donors.sort_by("donor_id").combine_chunks()
        points = metric.points(probes)
        target_axes, radius = (
            probes[name].to_numpy() for name in ("_wanted", "_radius")
        )
        donor_indices, distances = nearest_in_block(
            points,
            target_axes,
            radius,
            metric.points(donors),
            self.k,
            metric.averaged,
            self.reach,
        )

        def build_matches(flat_indices: np.ndarray) -> pa.Table:
            rows, ranks = np.divmod(flat_indices, self.k)
            neighbours = donors.take(donor_indices[rows, ranks])
            values = metric.values(neighbours)
            difference = (points[rows] - values)[:, LABELS:]
            return pa.table(
                {
                    **{
                        name: probes[name].take(rows)
                        for name in _asking(probes.column_names)
                    },
                    **{name: neighbours[name] for name in ("donor_id", *self.tags)},
                    **self._shown(values, target_axes[rows]),
                    "nearness": distances[rows, ranks],
                    "squared_sum": np.nansum(difference**2, axis=1),
                    "n_shared": (~np.isnan(difference)).sum(axis=1, dtype=np.int32),
                }
            )

        match_chunks = map(build_matches, pieces(np.flatnonzero(donor_indices >= 0)))
        if self.regions is None:
            return match_chunks
        build_probes = partial(self._onward, probes, distances[:, -1])
        candidates = self.regions.reached(
            points, target_axes, self.reach * distances[:, -1]
        )
        # Concatenating with empty tables gives every chunk the combined match and probe schema.
        empty_tables = [
            build_matches(np.empty(0, dtype=int)),
            build_probes(np.empty((2, 0), dtype=int)),
        ]
        return (
            pa.concat_tables(
                [*empty_tables, chunk], promote_options="default"
            ).combine_chunks()
            for chunk in filter(
                len, itertools.chain(match_chunks, map(build_probes, candidates))
            )
        )

    def _shown(
        self, values: np.ndarray, target_axes: np.ndarray
    ) -> dict[str, pa.Array]:
        if not self.whole_donors:
            return {
                "donor_value": pa.array(values[np.arange(len(values)), target_axes])
            }
        flat_values = pa.array(values[:, LABELS:].ravel(), from_pandas=True)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(
            self.space.coordinates
        )
        return {"donor_values": pa.ListArray.from_arrays(offsets, flat_values)}

    def _onward(
        self, probes: pa.Table, radius: np.ndarray, pairs: np.ndarray
    ) -> pa.Table:
        home_cells = probes["_cell"].to_numpy()
        rows, regions = pairs[:, pairs[1] != home_cells[pairs[0]]]
        return (
            probes.drop_columns(["_radius", "_cell"])
            .take(rows)
            .append_column("_radius", pa.array(radius[rows]))
            .append_column("_cell", pa.array(regions))
            .append_column("_home", pa.array(home_cells[rows]))
            .append_column("_reach", pa.array(self.reach * radius[rows]))
        )


def _asking(names: Sequence[str]) -> list[str]:
    """Return a probe's leading query and target-axis columns, which are copied to its matches."""
    return [name for name in names if name.startswith(_QUERY) or name == "_wanted"]


def _choose_views(
    donors: DataFrame, key: str, metric: DistanceMetric, size: int
) -> list[int]:
    """Select the missing-value patterns worth indexing as views, best first.

    A view is a copy of the donors with some coordinates masked. A query must search both sides of
    a split on a coordinate that it lacks, so each such split doubles its work. A view is never
    split on its masked coordinates, and serves every query that lacks at least those. Queries are
    assumed to have missing-value patterns similar to the donors'; a poor choice affects run time
    but not results.
    """
    sample_df = hash_sample(
        donors, f"xxhash64({quoted(key)})", donor_cells.MIN_SAMPLE_ROWS / size
    )
    sample = metric.points(metric.place(sample_df, "0L").toArrow())
    if not len(sample):
        return []
    group_shares = np.unique(sample[:, 0], return_counts=True)[1] / len(sample)
    # A view is a 63-bit mask, so later coordinates are never masked.
    values = sample[:, LABELS : LABELS + 63]
    observed = [column[~np.isnan(column)] for column in values.T]
    widths = np.array(
        [np.ptp(np.quantile(v, [1 / 8, 7 / 8])) if len(v) else 0 for v in observed]
    )
    n_splits = np.zeros(len(widths))
    for _ in range(int(math.log2(size * (group_shares @ group_shares) / LEAF_ROWS))):
        n_splits[np.argmax(widths / 2**n_splits)] += 1
    patterns, counts = np.unique(np.isnan(values), axis=0, return_counts=True)
    most_common = np.argsort(-counts, kind="stable")[:256]
    patterns, shares = patterns[most_common], counts[most_common] / len(sample)
    queries_per_donor = shares * patterns.sum(axis=1) * ~patterns.all(axis=1)

    # Estimate the comparisons per donor for each query pattern (column) in each view (row).
    null_splits = patterns @ n_splits
    is_compatible = (patterns[:, None] <= patterns).all(axis=2)
    costs = (
        queries_per_donor
        * LEAF_ROWS
        * 2 ** (null_splits - is_compatible * null_splits[:, None])
    )
    current_costs = queries_per_donor * LEAF_ROWS * 2**null_splits
    selected = []
    while len(selected) < MAX_VIEWS:
        savings = np.maximum(current_costs - costs, 0).sum(axis=1)
        if savings.max() <= VIEW_COST:
            break
        selected.append(savings.argmax())
        current_costs = np.minimum(current_costs, costs[selected[-1]])
    return [
        sum(2 ** int(bit) for bit in np.flatnonzero(patterns[row])) for row in selected
    ]
