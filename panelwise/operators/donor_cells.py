"""Spatial partitioning of donors into cells, and routing of queries to those cells.

A cell holds about `CELL_ROWS` distinct donors at any table size, and up to twice as many including
duplicates. The space is first split into at most `MAX_REGIONS` regions using a bounded sample.
If that leaves regions larger than a cell, each is split again on the executors, and its k-d tree
stays distributed as one row of a DataFrame.
"""

import itertools
import math
import pickle
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelwise.functions.names import quoted
from panelwise.operators.boxes import BoundingBoxes, KdTree
from panelwise.operators.lookup import attach
from panelwise.operators.space import DistanceMetric
from panelwise.sources.storage import checkpoint, materialise

CELL_ROWS = 50_000
# Bounds both the sample collected to the driver and the bounding boxes sent to every task.
MAX_REGIONS = 10_000
SAMPLE_ROWS_PER_CELL = 32
MIN_SAMPLE_ROWS = 20_000
# A cell's queries are processed in batches of about this many rows, or fewer to use all cores.
BATCH_ROWS = 200_000
MIN_BATCH_ROWS = 1_000
# Query cost is heavily skewed across cells. Several batches per core balance the load.
BATCHES_PER_CORE = 4
CELLS_PER_TASK = 4
# Bounds task memory: a task holds one cell and at most this many of its queries at a time.
STEP_ROWS = 25_000
# Up to this many queried cells are listed in an IN filter, which lets the scan skip all others.
MAX_NAMED_CELLS = 2_000

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table | Iterator[pa.Table]]

_TREE = "_cell long, tree binary"
_EXTENTS = ("min", "max", "count")


class DonorCells:
    """Partitioned `donors` with a `_cell` column, and their top-level bounding boxes, `regions`.

    `raw_donors` holds the `size` donors before deduplication, and is cheaper to read.
    Deduplication kept `k` of each set of identical donors. With `lasting`, donors are
    materialised sorted by cell.
    """

    def __init__(
        self,
        raw_donors: DataFrame,
        donors: DataFrame,
        space: DistanceMetric,
        size: int,
        k: int,
        lasting: bool,
    ):
        self._space, self._inner_boxes = space, None
        tree = _build_region_tree(raw_donors, space, size, k)
        assigned = _with_cell(donors, lambda batch: tree.leaf_of(space.points(batch)))
        is_single_level = size / CELL_ROWS <= MAX_REGIONS
        self.donors = (
            _store_by_cell(assigned, tree)
            if lasting and is_single_level
            else checkpoint(assigned)
        )
        self.regions = _build_bounding_boxes(space, tree, self._extents().toArrow())
        if not is_single_level:
            self._cut_regions_into_cells()
            if lasting:
                self.donors = materialise(self.donors.sort("_cell"))

    def send_home(self, queries: DataFrame, k: int) -> DataFrame:
        """Assign each query its home `_cell`, the one likeliest to hold its `k` nearest donors."""
        find_home = partial(_home, self._space, k)
        routed = checkpoint(_with_cell(queries, partial(find_home, self.regions)))
        if self._inner_boxes is None:
            return routed
        return _route_to_cells(
            routed,
            self._inner_boxes,
            lambda t, rows: (..., find_home(BoundingBoxes(**t), rows)),
        )

    def send_onward(self, queries: DataFrame) -> DataFrame:
        """Route queries from regions to their cells within `_reach`, excluding `_home`."""
        if self._inner_boxes is None:
            return queries
        space = self._space

        def find_cells_in_range(tree: dict, rows: pa.Table) -> np.ndarray:
            target_axes, radii = (
                rows[name].to_numpy() for name in ("_wanted", "_reach")
            )
            return BoundingBoxes(**tree).within(space.points(rows), target_axes, radii)

        return _route_to_cells(queries, self._inner_boxes, find_cells_in_range).filter(
            "_cell != _home"
        )

    def _cut_regions_into_cells(self) -> None:
        space = self._space

        def build_cell_tree(sample: pa.Table, region: pa.Table) -> pa.Table:
            points = space.points(sample)
            tree = KdTree.into_cells(
                points, SAMPLE_ROWS_PER_CELL, by_bulk=space.by_bulk
            )
            return _serialize_tree(region, tree)

        def find_leaves(tree: dict, rows: pa.Table) -> tuple:
            return ..., KdTree(**tree).leaf_of(space.points(rows))

        def build_cell_boxes(extents: pa.Table, tree_row: pa.Table) -> pa.Table:
            return _serialize_tree(
                tree_row,
                _build_bounding_boxes(
                    space, KdTree(**_deserialize_tree(tree_row)), extents
                ),
            )

        sample = hash_sample(
            self.donors, space.fingerprints()[1], SAMPLE_ROWS_PER_CELL / CELL_ROWS
        )
        regions = self.donors.selectExpr("_cell AS _cell").distinct().groupBy("_cell")
        trees = checkpoint(
            sample.groupBy("_cell")
            .cogroup(regions)
            .applyInArrow(build_cell_tree, _TREE)
        )
        self.donors = _route_to_cells(self.donors, trees, find_leaves)
        extents = self._extents().withColumn("_region", F.shiftright("_cell", 32) - 1)
        cogrouped = extents.groupBy("_region").cogroup(trees.groupBy("_cell"))
        self._inner_boxes = checkpoint(cogrouped.applyInArrow(build_cell_boxes, _TREE))

    def _extents(self) -> DataFrame:
        def aggregate_axes(stat: str) -> str:
            return ", ".join(f"double({stat}({axis}))" for axis in self._space.axes)

        arrays = (
            F.expr(f"array({aggregate_axes(stat)}) AS {stat}") for stat in _EXTENTS
        )
        return self.donors.groupBy("_cell").agg(*arrays)


def meet(
    queries: DataFrame, cell_data: DataFrame, func: CogroupFunction, schema: StructType
) -> DataFrame:
    """Cogroup by `_cell`, applying `func` to each batch of queries and that cell's data.

    Queries are counted per cell first, so a hot cell is spread over many tasks. DataFrames without
    the column are a single cell. `func` returns a table, or yields a large one in chunks.
    """
    if "_cell" in queries.columns:
        query_counts = queries.groupBy("_cell").agg(F.count("*").alias("_visits"))
        local_counts = query_counts.limit(MAX_NAMED_CELLS + 1).toArrow()
        if len(local_counts) <= MAX_NAMED_CELLS:
            query_counts = queries.sparkSession.createDataFrame(local_counts)
            n_cells, n_queries = len(local_counts), sum(
                local_counts["_visits"].to_pylist()
            )
            cell_ids_sql = "".join(
                f", {cell}" for cell in local_counts["_cell"].to_pylist()
            )
            cell_data = cell_data.filter(f"_cell IN (-1{cell_ids_sql})")
        else:
            query_counts = checkpoint(query_counts)
            n_cells, n_queries = query_counts.agg(
                F.count("*"), F.sum("_visits")
            ).first()
        sides = [
            attach(side, query_counts, ["_cell"], n_cells)
            for side in (queries, cell_data)
        ]
    else:
        n_cells, n_queries = 1, queries.count()
        single_cell_exprs = ["*", "0L AS _cell", f"{n_queries}L AS _visits"]
        sides = [side.selectExpr(*single_cell_exprs) for side in (queries, cell_data)]

    cores = queries.sparkSession.sparkContext.defaultParallelism
    rows_per_core = max(math.ceil(n_queries / cores), MIN_BATCH_ROWS)
    batch_rows = min(
        rows_per_core, max(rows_per_core // BATCHES_PER_CORE, STEP_ROWS), BATCH_ROWS
    )
    n_tasks = (
        max(min(n_cells, 4 * cores), n_cells // CELLS_PER_TASK, 1)
        + n_queries // batch_rows
    )
    max_salt = f"(_visits - 1) DIV {batch_rows}"
    row_hash = f"xxhash64({', '.join(map(quoted, queries.columns))})"
    salt_exprs = [
        f"pmod({row_hash}, {max_salt} + 1)",
        f"explode(sequence(0L, {max_salt}))",
    ]
    salted_queries, replicated_data = (
        side.withColumn("_task", F.expr(salt_expr))
        .withColumn("_task", F.expr(f"int(pmod(hash(_cell) + _task, {n_tasks}))"))
        .withColumn("_is_visit", F.lit(is_query))
        .drop("_visits")
        for side, salt_expr, is_query in zip(sides, salt_exprs, (True, False))
    )
    query_columns = queries.columns
    data_columns = cell_data.columns
    output_columns = schema.names
    step_rows = STEP_ROWS

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for query_rows, data_rows in _iter_cogroups(batches, step_rows):
            result = func(
                query_rows.select(query_columns).combine_chunks(),
                data_rows.select(data_columns),
            )
            for chunk in [result] if isinstance(result, pa.Table) else result:
                yield from chunk.select(output_columns).to_batches(step_rows)

    return (
        salted_queries.unionByName(replicated_data, allowMissingColumns=True)
        .repartitionById(n_tasks, "_task")
        .sortWithinPartitions(F.expr("2 * _cell + int(_is_visit)"))
        .drop("_task")
        .mapInArrow(process_partition, schema)
    )


def _iter_cogroups(
    batches: Iterator[pa.RecordBatch], step_rows: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield up to `step_rows` queries at a time, paired with their cell's data.

    The input must be sorted by cell, with data rows before query rows.
    """

    def iter_runs() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in filter(len, batches):
            cells, sides = (np.asarray(batch[name]) for name in ("_cell", "_is_visit"))
            starts = [
                0,
                *(np.flatnonzero(np.diff(cells) | np.diff(sides)) + 1).tolist(),
            ]
            for start, end in itertools.pairwise([*starts, len(batch)]):
                yield cells[start], sides[start], batch[start:end]

    for _, cell_runs in itertools.groupby(iter_runs(), lambda run: run[0]):
        data_batches, pending_queries = [], []
        # Otherwise Arrow retains memory freed by earlier cells for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        for _, is_query, rows in cell_runs:
            if not is_query:
                data_batches.append(rows)
            elif data_batches:
                query_rows = pa.Table.from_batches([*pending_queries, rows])
                while len(query_rows) > step_rows:
                    yield query_rows[:step_rows], pa.Table.from_batches(data_batches)
                    query_rows = query_rows[step_rows:]
                pending_queries = query_rows.to_batches()
        if pending_queries:
            yield pa.Table.from_batches(pending_queries), pa.Table.from_batches(
                data_batches
            )


def hash_sample(df: DataFrame, hash_expr: str, share: float) -> DataFrame:
    """Sample the fraction `share` of rows using a 64-bit hash expression."""
    return df.filter(
        f"shiftrightunsigned({hash_expr}, 11) < {int(min(share, 1) * 2**53)}"
    )


def _build_region_tree(
    donors: DataFrame, space: DistanceMetric, size: int, k: int
) -> KdTree:
    """Build a k-d tree on sampled distinct points, aiming for equal donor counts per region."""
    n_regions = min(size / CELL_ROWS, MAX_REGIONS)
    n_sampled = min(size, max(MIN_SAMPLE_ROWS, SAMPLE_ROWS_PER_CELL * n_regions))
    sample = hash_sample(donors, space.fingerprints()[0], n_sampled / size)
    hashes = [
        f"{expression} AS _hash_{n}"
        for n, expression in enumerate(space.fingerprints())
    ]
    distinct = sample.groupBy(*map(F.expr, hashes)).agg(
        *(F.expr(f"min({name}) AS {name}") for name in ["_view", *space.axes]),
        F.expr(f"least(count(*), {k}) AS _copies"),
    )
    rows = distinct.toArrow()
    leaf_rows = math.ceil(n_sampled / n_regions)
    return KdTree.into_cells(
        space.points(rows), leaf_rows, rows["_copies"].to_numpy(), space.by_bulk
    )


def _with_cell(
    df: DataFrame, find_cells: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("_cell", pa.array(find_cells(batch)))

    nullable_fields = [StructField(field.name, field.dataType) for field in df.schema]
    return df.mapInArrow(add_cells, StructType(nullable_fields).add("_cell", "long"))


def _store_by_cell(donors: DataFrame, tree: KdTree) -> DataFrame:
    """Materialise donors sorted by `_cell` in one pass.

    A global sort would read them twice, because range partitioning samples its input.
    """
    is_leaf = tree.child == 0
    n_cells = int(is_leaf.sum())
    shuffle_partitions = int(
        donors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_files = max(min(n_cells, shuffle_partitions), math.ceil(n_cells / CELLS_PER_TASK))
    partition_by_node = ((is_leaf.cumsum() - 1) * n_files // n_cells).tolist()
    partition_id = F.get(
        F.from_json(F.lit(str(partition_by_node)), "array<int>"),
        F.col("_cell").cast("int"),
    )
    return materialise(
        donors.repartitionById(n_files, partition_id).sortWithinPartitions("_cell")
    )


def _route_to_cells(
    rows: DataFrame, trees: DataFrame, route: Callable[[dict, pa.Table], tuple]
) -> DataFrame:
    """Route rows from regions to cells. `route` returns row indices and their leaf IDs."""

    def route_batch(region_rows: pa.Table, tree: pa.Table) -> pa.Table:
        row_indices, leaves = route(_deserialize_tree(tree), region_rows)
        routed = region_rows.take(np.arange(len(region_rows))[row_indices])
        cells = pa.array((routed["_cell"].to_numpy() + 1) << 32 | leaves)
        return routed.set_column(routed.column_names.index("_cell"), "_cell", cells)

    return checkpoint(meet(rows, trees, route_batch, rows.schema))


def _home(
    space: DistanceMetric, k: int, boxes: BoundingBoxes, rows: pa.Table | pa.RecordBatch
) -> np.ndarray:
    return boxes.home(
        space.points(rows), rows["_wanted"].to_numpy(), k, fewest_axes_first=True
    )


def _build_bounding_boxes(
    space: DistanceMetric, tree: KdTree, extents: pa.Table
) -> BoundingBoxes:
    stats = [np.array(extents[stat].to_pylist(), dtype=float) for stat in _EXTENTS]
    return BoundingBoxes.from_leaves(
        tree, extents["_cell"].to_numpy() % 2**32, stats, space.averaged
    )


def _serialize_tree(region: pa.Table, tree: KdTree | BoundingBoxes) -> pa.Table:
    return pa.table({"_cell": region["_cell"], "tree": [pickle.dumps(vars(tree))]})


def _deserialize_tree(row: pa.Table) -> dict:
    return pickle.loads(row["tree"][0].as_py())
