import re
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from panelwise.operators import balancing, boxes, donor_cells, lookup, neighbours
from panelwise.operators.imputation import Imputer, column_roles
from panelwise.operators.space import DistanceMetric
from panelwise.queries import (
    features,
)
from panelwise.queries.inputs import measures
from panelwise.schema import MEASURES
from tests.support import assert_same_rows, get_executed_plan


def compute_distances(
    query: np.ndarray, donors: np.ndarray, averaged: bool = True
) -> np.ndarray:
    squared_diffs = (donors - query) ** 2
    n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
    total = np.nansum(squared_diffs, axis=1)
    return (
        np.where(n_shared > 0, total / np.maximum(n_shared, 1), np.nan)
        if averaged
        else total
    )


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower size limits so small tables use the large-table paths: regions, cells and views."""
    limits = {"CELL_ROWS": 15, "MAX_REGIONS": 4, "BATCH_ROWS": 150}
    for name, value in (
        limits | {"MIN_SAMPLE_ROWS": 60, "SAMPLE_ROWS_PER_CELL": 8}
    ).items():
        monkeypatch.setattr(donor_cells, name, value)
    for name, value in {"LEAF_ROWS": 1, "VIEW_COST": 0, "MAX_VIEWS": 2}.items():
        monkeypatch.setattr(neighbours, name, value)
    monkeypatch.setattr(lookup, "BROADCAST_NUMBERS", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 25)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10_000),
    n_donors=st.sampled_from([0, 1, 4, 300, 1500]),
    gap_share=st.sampled_from([0.0, 0.1, 0.7]),
    decimals=st.sampled_from([-2, 0, 3]),
    averaged=st.booleans(),
)
def test_block_search_matches_brute_force(
    seed, n_donors, gap_share, decimals, averaged
):
    rng = np.random.default_rng(seed)

    def generate_points(n: int) -> np.ndarray:
        values = (rng.lognormal(size=(n, 4)) * [1, 5, 100, 0.01]).round(decimals)
        values[rng.random(values.shape) < gap_share] = np.nan
        return np.hstack([rng.choice([1.0, 1.0, 1.0, 2.0], (n, boxes.LABELS)), values])

    donors = generate_points(n_donors)
    queries = generate_points(60)
    target_axes = rng.integers(donors.shape[1], size=len(queries))
    radii = np.full(len(queries), np.inf)
    matches, _ = boxes.nearest_in_block(
        queries, target_axes, radii, donors, 5, averaged, 1.0
    )
    for query, axis, indices in zip(queries, target_axes, matches, strict=True):
        distances = compute_distances(query[2:], donors[:, 2:], averaged).round(8)
        distances[
            np.isnan(donors[:, axis]) | (donors[:, :2] != query[:2]).any(axis=1)
        ] = np.nan
        ranked = np.argsort(distances, kind="stable")[:5]
        assert (
            indices[indices >= 0].tolist()
            == ranked[~np.isnan(distances[ranked])].tolist()
        )


@pytest.mark.usefixtures("tiny_tasks")
def test_identical_donors_are_ranked_by_lowest_id(spark):
    df = spark.range(200).selectExpr(
        "id AS panel_id", "1D AS a", "IF(id = 150, NULL, 2D) AS b"
    )
    donors = Imputer(df, ["a", "b"]).nearest_donors(df).orderBy("place").collect()
    assert [(row.panel_id, row.donor_id) for row in donors] == [
        (150, n) for n in range(5)
    ]


@pytest.mark.parametrize("cell_rows", [10, 1_000])
def test_imputer_handles_complete_and_all_null_rows(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(donor_cells, "CELL_ROWS", cell_rows)
    donors = spark.range(41).selectExpr(
        "id AS panel_id", "id * 1D AS a", "id * 2D AS b"
    )
    imputer = Imputer(donors, ["a", "b"])
    assert_same_rows(imputer.transform(donors), donors)
    all_null_df = spark.createDataFrame(
        [(99, None, None)], "panel_id long, a double, b double"
    )
    assert imputer.transform(all_null_df).collect() == [(99, 20, 40)]


def test_string_and_low_cardinality_columns_are_categorical(spark):
    columns = ["nullif(id % 6, 0) AS five", "id % 6 AS six", "hex(id) AS text"]
    df = spark.range(7).selectExpr(*columns)
    assert sorted(column_roles(df, df.columns).collect()) == [
        ("five", 5, "categorical"),
        ("six", 6, "numeric"),
        ("text", 7, "categorical"),
    ]


def test_imputer_averages_distance_over_shared_columns_and_falls_back_to_mean(spark):
    rows = [
        (0, 0.0, 0.0, None),
        (1, 2.0, None, 10.0),
        (2, 2.0, 1.0, 20.0),
        (3, None, None, None),
    ]
    df = spark.createDataFrame(rows, "panel_id long, a double, b double, c double")
    imputed = (
        Imputer(df, ["a", "b", "c"], k=1).transform(df).orderBy("panel_id").collect()
    )
    expected = [(0, 0, 0, 20), (1, 2, 0, 10), (2, 2, 1, 20), (3, 4 / 3, 0.5, 15)]
    assert np.allclose(imputed, expected)


def test_probes_per_missing_value_at_most_double_with_10x_rows(
    spark, small, monkeypatch
):
    # Dividing the limits by 10 simulates tables of 200,000 and 2,000,000 rows.
    monkeypatch.setattr(donor_cells, "CELL_ROWS", donor_cells.CELL_ROWS // 10)
    for name in ("LEAF_ROWS", "VIEW_COST"):
        monkeypatch.setattr(neighbours, name, getattr(neighbours, name) / 10)
    probe_counts = []

    def meet_spy(probes, *args):
        probe_counts.append(probes.count())
        return donor_cells.meet(probes, *args)

    monkeypatch.setattr(neighbours, "meet", meet_spy)
    for n_copies in (1, 10):
        jittered = (
            f"{c} * (1 + hash(panel_id, copy, '{c}') / 1e11) AS {c}" for c in MEASURES
        )
        copies = measures(spark, small).selectExpr(
            "*", f"explode(sequence(1, {n_copies})) AS copy"
        )
        panels = copies.selectExpr(
            "panel_id * 10 + copy AS panel_id", *jittered
        ).repartition(4)
        Imputer(panels, MEASURES).fill_cells(panels.where("panel_id % 10 = 1"))
    n_missing, n_forwarded, n_missing_10x, n_forwarded_10x = probe_counts
    assert n_forwarded_10x / n_missing_10x <= 2 * n_forwarded / n_missing <= 5


def test_persistent_index_reads_only_probed_cells(spark, monkeypatch):
    monkeypatch.setattr(donor_cells, "CELL_ROWS", 100)
    donors = spark.range(5_000).selectExpr(
        "id AS panel_id", "id * 1D AS a", "id / 100 AS b"
    )
    query_df = spark.createDataFrame(
        [(-1, 2_000.0, None)], "panel_id long, a double, b double"
    )
    imputed = Imputer(donors, ["a", "b"], lasting=True).transform(query_df)
    (cell_ids,) = set(
        re.findall(r"_cell#\d+L (?:IN \(|= )([-\d,]+)", get_executed_plan(imputed))
    )
    assert len(cell_ids.split(",")) <= 3
    assert imputed.collect() == [(-1, 2_000, pytest.approx(20))]


def test_hot_cell_is_fully_processed_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(donor_cells, "STEP_ROWS", 300, raising=False)
    probes = spark.range(20_000).selectExpr("id", "IF(id < 100, id % 4, 0) AS _cell")
    donors = spark.range(36_000).selectExpr("id AS donor_id", "id % 3 AS _cell")

    def report_sizes(batch: pa.Table, cell_donors: pa.Table) -> pa.Table:
        sizes = {"n_arrived": len(batch), "n_present": len(cell_donors)}
        return pa.table(
            {"id": batch["id"]} | {k: [n] * len(batch) for k, n in sizes.items()}
        )

    schema = StructType.fromDDL("id long, n_arrived long, n_present long")
    result = donor_cells.meet(probes, donors, report_sizes, schema).toPandas()
    assert sorted(result.id) == [n for n in range(20_000) if n >= 100 or n % 4 < 3]
    assert result.n_arrived.max() == 300 and set(result.n_present) == {12_000}


@pytest.mark.parametrize("reach", [neighbours.EXACT, neighbours.APPROXIMATE])
def test_search_computes_few_pairwise_distances(monkeypatch, reach):
    points = np.random.default_rng(0).normal(size=(3_000, 8))
    points[:, : boxes.LABELS] = 1
    original_distance = boxes._nearness
    pair_counts = []

    def distance_spy(*args) -> np.ndarray:
        distances = original_distance(*args)
        pair_counts.append(distances.size)
        return distances

    monkeypatch.setattr(boxes, "_nearness", distance_spy)
    target_axes = np.zeros(200, int)
    radii = np.full(200, np.inf)
    matches, _ = boxes.nearest_in_block(
        points[:200], target_axes, radii, points, 5, True, reach
    )
    assert matches[:, 0].tolist() == list(range(200)) and sum(pair_counts) < 200 * 30


@pytest.mark.parametrize(("offset", "step"), [(1e9, 1e-3), (1e150, 1e145), (0, 1e-5)])
def test_candidate_filter_keeps_all_neighbours_for_large_or_tied_values(offset, step):
    points = offset + step * np.random.default_rng(0).integers(30, size=(700, 5))
    points[:, : boxes.LABELS] = 1
    target_axes = np.zeros(50, int)
    radii = np.full(50, np.inf)
    matches, _ = boxes.nearest_in_block(
        points[:50], target_axes, radii, points, 5, True, 1.0
    )
    for query, indices in zip(points, matches, strict=False):
        distances = compute_distances(query[2:], points[:, 2:])
        distances = np.where(distances < 2.0**53, distances.round(8), distances)
        assert indices.tolist() == np.argsort(distances, kind="stable")[:5].tolist()


def test_deduplication_sorts_only_points_with_excess_duplicates(spark, monkeypatch):
    monkeypatch.setattr(donor_cells, "CELL_ROWS", 300)
    original_deduplicate = neighbours.NeighbourIndex._without_spare_copies
    row_counts = []

    def deduplicate_spy(index, df):
        row_counts.append(df.count())
        return original_deduplicate(index, df)

    monkeypatch.setattr(
        neighbours.NeighbourIndex, "_without_spare_copies", deduplicate_spy
    )
    donors = spark.range(1_000).selectExpr("id", "double(least(id, 900)) AS a")
    index = neighbours.NeighbourIndex(
        donors, "id", DistanceMetric(["a"], averaged=True)
    )
    assert sorted(row.donor_id for row in index._donors.collect()) == list(range(905))
    assert row_counts == [100]


def test_queries_spanning_all_regions_are_fully_forwarded_in_bounded_batches():
    metric = DistanceMetric(["a"], averaged=True)
    n_queries = 2_000
    n_regions = 256
    points = np.column_stack([np.ones((n_regions, boxes.LABELS)), np.arange(n_regions)])
    tree = boxes.KdTree.through(points, leaf_rows=1)
    leaves = tree.leaf_of(points)
    regions = boxes.BoundingBoxes.from_leaves(
        tree, *boxes._leaf_extents(points, leaves), averaged=True
    )
    base_row = dict(zip(metric.axes, points[0], strict=True)) | {
        "_view": 0,
        "_cell": leaves[0],
    }
    query_row = base_row | {"_wanted": boxes.LABELS, "_radius": np.inf}
    probes = pa.Table.from_pylist([query_row | {"query": n} for n in range(n_queries)])
    task = neighbours._Task(
        metric, 5, neighbours.EXACT, whole_donors=False, regions=regions
    )
    batches = list(task(probes, pa.Table.from_pylist([base_row | {"donor_id": 7}])))
    assert max(map(len, batches)) < 10_000
    result = pa.concat_tables(batches).to_pandas()
    assert sorted(result["query"][result.donor_id == 7]) == list(range(n_queries))
    forwarded = result[result.donor_id.isna()]
    assert not forwarded.duplicated(["query", "_cell"]).any()
    assert forwarded["_cell"].value_counts().to_dict() == dict.fromkeys(
        leaves[1:], n_queries
    )


@pytest.mark.parametrize("averaged", [False, True])
def test_candidate_filter_uses_one_term_per_axis_without_missing_values(averaged):
    points = np.random.default_rng(0).normal(size=(2_000, 14)).round(1)
    points[:, : boxes.LABELS], points[::7, -1] = 1, np.nan
    target_axes = np.zeros(40, int)
    radii = np.full(40, np.inf)
    assert boxes._CandidateFilter(
        points[:40], target_axes, points, averaged
    )._asking.shape == (40, 11 + 2 + 3)
    matches, _ = boxes.nearest_in_block(
        points[:40], target_axes, radii, points, 5, averaged, 1.0
    )
    for query, indices in zip(points, matches, strict=False):
        distances = compute_distances(query[2:], points[:, 2:], averaged).round(8)
        assert indices.tolist() == np.argsort(distances, kind="stable")[:5].tolist()


def test_cell_with_enough_probes_to_saturate_a_core_is_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(donor_cells, "STEP_ROWS", 500)
    cores = spark.sparkContext.defaultParallelism
    probes = spark.range(4_000 * cores).selectExpr("id", f"id % {cores} AS _cell")
    donors = spark.range(cores).selectExpr("id AS donor_id", "id AS _cell")
    schema = StructType.fromDDL("id long, _cell long")
    result = donor_cells.meet(probes, donors, lambda batch, cell_donors: batch, schema)
    assignments = result.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert sorted(assignments.id) == list(range(4_000 * cores))
    assert assignments.groupby(["_cell", "task"]).size().max() < 1_500


def test_sibling_box_bounds_share_one_query_array(monkeypatch):
    points = np.random.default_rng(0).normal(size=(3_000, 6))
    points[:, : boxes.LABELS] = 1
    original_bound = boxes.BoundingBoxes.bound
    query_arrays = []

    def bound_spy(tree, node, queries, target_axes) -> np.ndarray:
        if np.isscalar(node) and node:
            query_arrays.append(queries)
        return original_bound(tree, node, queries, target_axes)

    monkeypatch.setattr(boxes.BoundingBoxes, "bound", bound_spy)
    query_args = points[:500], np.zeros(500, int), np.full(500, np.inf)
    matches, _ = boxes.nearest_in_block(
        *query_args, points, 5, False, neighbours.APPROXIMATE
    )
    assert matches[:, 0].tolist() == list(range(500))
    assert (
        2 * len({queries.ctypes.data for queries in query_arrays})
        == len(query_arrays)
        > 0
    )


def test_duplicates_at_most_double_cell_size(spark, monkeypatch):
    monkeypatch.setattr(donor_cells, "CELL_ROWS", 300)
    donors = spark.range(9_600).selectExpr("id", "double(id % 1200) AS a")
    index = neighbours.NeighbourIndex(
        donors, "id", DistanceMetric(["a"], averaged=True)
    )
    sizes = index._donors.groupBy("_cell").count().toPandas()["count"]
    assert sizes.sum() == 5 * 1_200 and sizes.max() <= 600
    matches = index.search(donors.where("id = 9599"), ["id"]).orderBy("place").collect()
    assert [row.donor_id for row in matches] == [1_199 + 1_200 * n for n in range(5)]


def test_search_prunes_leaves_outside_query_radius(monkeypatch):
    donors = np.column_stack([np.ones((4_000, boxes.LABELS)), np.arange(4_000)])
    queries = np.column_stack([np.ones((3, boxes.LABELS)), [-50, 9_000, 0]])
    original_pairs = boxes._CandidateFilter.pairs
    query_counts = []

    def pairs_spy(candidate_filter, leaf_queries, *args):
        query_counts.append(len(leaf_queries))
        return original_pairs(candidate_filter, leaf_queries, *args)

    monkeypatch.setattr(boxes._CandidateFilter, "pairs", pairs_spy)
    query_args = queries, np.zeros(3, int), np.full(3, 4.0)
    matches, _ = boxes.nearest_in_block(*query_args, donors, 5, False, neighbours.EXACT)
    assert matches.tolist() == [
        [-1] * 5,
        [-1] * 5,
        [0, 1, 2, -1, -1],
    ] and query_counts == [1]


def test_unused_memory_is_released_before_each_cell(monkeypatch):
    batch = pa.record_batch(
        {"_cell": [0, 0, 1, 1, 2, 2], "_is_visit": [False, True] * 3}
    )
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    cogroups = donor_cells._iter_cogroups(iter([batch]), step_rows=10)
    assert [pool.release_unused.call_count for _ in cogroups] == [1, 2, 3]


def test_exact_search_does_not_copy_full_donor_array():
    donors = np.random.default_rng(0).normal(size=(100_000, 14))
    donors[:, : boxes.LABELS] = 1
    query_args = donors[:3], np.zeros(3, int), np.full(3, np.inf)
    tracemalloc.start()
    matches, _ = boxes.nearest_in_block(*query_args, donors, 5, False, neighbours.EXACT)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < donors.nbytes
    for query, indices in zip(donors, matches, strict=False):
        assert (
            indices.tolist()
            == np.argsort(compute_distances(query, donors, False))[:5].tolist()
        )


def test_minority_neighbour_search_does_not_return_features(spark, monkeypatch):
    output_columns = []

    def meet_spy(probes, donors, func, schema):
        output_columns.extend(schema.names)
        return donor_cells.meet(probes, donors, func, schema)

    monkeypatch.setattr(neighbours, "meet", meet_spy)
    df = spark.range(9).selectExpr(
        "id AS panel_id", "pow(id, 2) AS a", "int(id < 3) AS label"
    )
    matches = balancing.minority_neighbours(df, ["a"], k=1).collect()
    assert sorted(matches) == [(0, 1, 1, 1), (1, 1, 0, 1), (2, 1, 1, 3)]
    assert "donor_id" in output_columns and "donor_values" not in output_columns


def test_outlier_ratios_do_not_fan_out_minority_rows_to_all_cells(spark, monkeypatch):
    ratio = "IF(id % 100 = 0, 1e9, pmod(hash(id), 100) / 100) AS ratio"
    df = spark.range(4_000).selectExpr(
        "id AS panel_id", "id AS a", ratio, "int(id < 1600) label"
    )
    single_cell_result = balancing.minority_neighbours(df, ["a", "ratio"]).toArrow()
    probe_counts = []

    def meet_spy(probes, *args):
        probe_counts.append(probes.count())
        return donor_cells.meet(probes, *args)

    monkeypatch.setattr(neighbours, "meet", meet_spy)
    monkeypatch.setattr(donor_cells, "CELL_ROWS", 200)
    assert_same_rows(
        balancing.minority_neighbours(df, ["a", "ratio"]), single_cell_result
    )
    n_initial, n_forwarded = probe_counts
    assert n_forwarded < n_initial / 4


def test_probes_and_matches_have_flat_numeric_schemas(spark, monkeypatch):
    type_names = set()

    def meet_spy(probes, donors, func, schema):
        type_names.update(
            field.dataType.typeName() for field in [*probes.schema, *schema]
        )
        return donor_cells.meet(probes, donors, func, schema)

    monkeypatch.setattr(neighbours, "meet", meet_spy)
    df = spark.range(9).selectExpr(
        "id AS panel_id", "id * 1D AS a", "nullif(id, 8) * 2D AS b"
    )
    matches = Imputer(df, ["a", "b"], k=1).nearest_donors(df).collect()
    assert [row[:5] for row in matches] == [(8, "b", 1, 7, 14)]
    assert type_names == {"integer", "long", "double"}


@pytest.mark.parametrize("cell_rows", [10, 1_000])
def test_null_keys_fall_back_to_mean_and_duplicate_keys_share_donors(
    spark, monkeypatch, cell_rows
):
    monkeypatch.setattr(donor_cells, "CELL_ROWS", cell_rows)
    donors = spark.range(41).selectExpr(
        "id AS panel_id", "id * 1D AS a", "id * 2D AS b"
    )
    imputer = Imputer(donors, ["a", "b"], k=2, lasting=True)
    rows = [(None, 3.0, None), (7, 10.0, None), (7, 40.0, None), (8, None, None)]
    df = spark.createDataFrame(rows, "panel_id long, a double, b double")
    imputed = imputer.transform(df).orderBy("a").collect()
    assert imputed == [(None, 3, 40), (7, 10, 50), (8, 20, 40), (7, 40, 50)]
    assert imputer.transform(df.limit(0)).isEmpty()


def test_persistent_index_writes_donors_once_and_limits_cells_per_file(
    spark, monkeypatch
):
    monkeypatch.setattr(donor_cells, "CELL_ROWS", 100)
    monkeypatch.setattr(donor_cells, "checkpoint", Mock(wraps=donor_cells.checkpoint))
    donors = spark.range(3_000).selectExpr("id", "id * 1D AS a")
    index = neighbours.NeighbourIndex(
        donors, "id", DistanceMetric(["a"], averaged=True), lasting=True
    )
    donor_cells.checkpoint.assert_not_called()
    stored = index._donors.select("donor_id", "_cell", "_metadata.file_name").toPandas()
    assert sorted(stored.donor_id) == list(range(3_000))
    assert stored.sort_values("file_name", kind="stable")[
        "_cell"
    ].is_monotonic_increasing
    assert (
        stored.groupby("file_name")["_cell"].nunique().max()
        == donor_cells.CELLS_PER_TASK
    )


@pytest.mark.parametrize(("max_named", "n_checkpoints"), [(3, 0), (2, 1)])
def test_probe_counting_skips_checkpoint_when_few_cells_are_probed(
    spark, monkeypatch, max_named, n_checkpoints
):
    monkeypatch.setattr(donor_cells, "MAX_NAMED_CELLS", max_named)
    monkeypatch.setattr(donor_cells, "checkpoint", Mock(wraps=donor_cells.checkpoint))
    probes = spark.range(30).selectExpr("id", "id % 3 AS _cell")
    donors = spark.range(5).selectExpr("id AS donor_id", "id AS _cell")
    result = donor_cells.meet(
        probes, donors, lambda batch, cell_donors: batch, probes.schema
    )
    assert sorted(result.collect()) == probes.collect()
    assert donor_cells.checkpoint.call_count == n_checkpoints


@pytest.mark.parametrize("averaged", [False, True])
@pytest.mark.parametrize("n_shared", [0, 3])
def test_candidate_filter_skips_axes_entirely_missing_on_one_side(averaged, n_shared):
    points = (
        np.random.default_rng(0)
        .normal(size=(2_040, boxes.LABELS + n_shared + 2))
        .round(1)
    )
    points[:, : boxes.LABELS] = 1
    queries, donors = points[:40], points[40:]
    queries[:, -1] = donors[:, -2] = np.nan
    target_axes = np.zeros(40, int)
    radii = np.full(40, np.inf)
    assert boxes._CandidateFilter(
        queries, target_axes, donors, averaged
    )._asking.shape == (40, n_shared + 2)
    matches, _ = boxes.nearest_in_block(
        queries, target_axes, radii, donors, 5, averaged, 1.0
    )
    for query, indices in zip(queries, matches, strict=True):
        distances = compute_distances(query[2:], donors[:, 2:], averaged).round(8)
        ranked = np.argsort(distances, kind="stable")[:5]
        assert (
            indices[indices >= 0].tolist()
            == ranked[~np.isnan(distances[ranked])].tolist()
        )
