"""Tests for gradient boosting with shared Spark jobs, using synthetic data."""

import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from panelwise.models import histograms, training
from panelwise.models.boosting import Balancing, BoostedTrees, TrainingSet, Settings
from panelwise.session import map_concurrently


def create_noisy_df(spark, n_rows: int):
    a, b, c = (f"(pmod(xxhash64(id, {n}), 1000) / 10)" for n in range(3))
    features = [
        f"{a} AS a",
        f"IF(id % 9 = 0, NULL, {b}) AS b",
        "id % 3 * 1D AS c",
        "sqrt(id) AS d",
    ]
    label = f"int({a} + {b} / 2 + {c} > 150) AS label"
    return spark.range(n_rows).selectExpr("id AS panel_id", *features, label)


def collect_scores(model: BoostedTrees, df) -> np.ndarray:
    return model.score(df).toPandas().sort_values("panel_id").score.to_numpy()


@pytest.mark.parametrize(("n_rows", "share"), [(3_000, 1.0), (30_000, 0.7)])
def test_scores_and_importances_match_mllib(spark, n_rows, share):
    df = create_noisy_df(spark, n_rows)
    training_set = TrainingSet.of(df, Balancing(positive_weight=2.3))
    model = BoostedTrees.fit(
        training_set, Settings(trees=7, row_share=share, feature_share=share)
    )
    mllib_model = GBTClassifier(
        weightCol="weight",
        maxIter=7,
        maxDepth=3,
        subsamplingRate=share,
        featureSubsetStrategy="all" if share == 1 else str(share),
        maxBins=64,
        minInstancesPerNode=10,
        seed=42,
    ).fit(training_set.frame)
    expected = replace(model, ensemble=mllib_model)
    assert (
        np.abs(collect_scores(model, df) - collect_scores(expected, df)).max() < 1e-10
    )
    assert model.importances() == pytest.approx(expected.importances())


def test_concurrent_fits_share_jobs_and_match_standalone_fit(spark, monkeypatch):
    df = create_noisy_df(spark, 2_000)
    params = Settings(trees=20, depth=2)
    n_fits = 8
    training_set = TrainingSet.of(df, Balancing())
    sc = spark.sparkContext

    def fit(fit_index: int) -> BoostedTrees:
        sc.setJobGroup("side by side", "")
        return BoostedTrees.fit(
            training_set, replace(params, rate=0.1 / (fit_index + 1))
        )

    models = list(map_concurrently(spark, fit, range(n_fits), n_fits))
    n_jobs = len(sc.statusTracker().getJobIdsForGroup("side by side"))
    assert n_jobs < n_fits * params.trees * params.depth * 0.75
    monkeypatch.setattr(training, "MAX_COLLECTED_TASKS", 0)
    monkeypatch.setattr(training, "STRETCH_TREES", 2)
    monkeypatch.setattr(training, "STRETCHES_PER_CHECKPOINT", 2)
    standalone_model = BoostedTrees.fit(training_set, replace(params, trees=7))
    assert np.array_equal(
        collect_scores(models[0].first_trees(7), df),
        collect_scores(standalone_model, df),
    )


def test_bin_edges_cover_upper_tail_when_sample_weight_exceeds_expected():
    edges = histograms.bin_edges(
        np.arange(1.0, 661), np.ones(660), expected=640, n_bins=64
    )
    assert edges.tolist() == [10 * n + 0.5 for n in range(1, 66)]


@pytest.mark.parametrize("n_rows", [0, 40, 5_000])
def test_bin_counts_and_sums_are_correct_for_single_and_paired_features(n_rows):
    rng = np.random.default_rng(0)
    bins = rng.integers(8, size=(5, n_rows), dtype=np.uint8)
    values = rng.normal(size=n_rows)
    is_in_bin = bins[:, None] == np.arange(8)[:, None]
    counts, sums = histograms._count_and_sum(bins, values, 8)
    assert np.array_equal(counts, is_in_bin.sum(axis=2))
    assert np.allclose(sums, is_in_bin @ values, rtol=0, atol=1e-10)


def test_blocks_are_cached_deserialized_at_every_tree_level(spark, monkeypatch):
    original_sum = training._FitScheduler._sum
    deserialized_flags = []

    def spy_sum(scheduler, requests):
        deserialized_flags.append(scheduler._blocks.getStorageLevel().deserialized)
        return original_sum(scheduler, requests)

    monkeypatch.setattr(training._FitScheduler, "_sum", spy_sum)
    BoostedTrees.fit(
        TrainingSet.of(create_noisy_df(spark, 500), Balancing()),
        Settings(trees=6, depth=1),
    )
    assert deserialized_flags == [True] * 6


def test_row_sample_mask_for_many_trees_avoids_whole_stage_codegen(spark, capsys):
    df = spark.range(200).selectExpr("id % 2 AS label")
    mask_df = df.select(training._row_sample_mask(100, 0.7, 42).alias("words"))
    mask_df.explain()
    (plan_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "rand(43)" in line
    )
    assert plan_node.startswith("Project")
    expected = df.selectExpr(*(f"rand({43 + n}) < 0.7D" for n in range(100))).collect()
    bits = [
        tuple(row.words[n // 16] >> n % 16 & 1 for n in range(100))
        for row in mask_df.collect()
    ]
    assert bits == expected


def test_fit_reads_stored_features_as_arrays_without_conversion(spark, monkeypatch):
    original_edges = training._edges
    feature_dtypes = []

    def spy_edges(training_df, *args):
        feature_dtypes.append(dict(training_df.dtypes)["features"])
        return original_edges(training_df, *args)

    monkeypatch.setattr(training, "_edges", spy_edges)
    BoostedTrees.fit(
        TrainingSet.of(create_noisy_df(spark, 500), Balancing()),
        Settings(trees=1, depth=1),
    )
    assert feature_dtypes == ["array<double>"]


def test_compute_histograms_limits_peak_memory_and_does_not_mutate_block():
    rng = np.random.default_rng(0)
    n_rows = 400_000
    unit = 2.0**-30
    bins = rng.integers(64, size=(5, n_rows), dtype=np.uint8)
    margin = rng.normal(size=n_rows)
    block = {"sign": 1.0, "weight": 1.0, "bins": bins, "n_bins": 64, "offered": []}
    block |= {"margin": margin.copy(), "n_trees": 1}
    tracemalloc.start()
    (sums,) = histograms._compute_histograms(block, [], 1, [], [0], unit)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 24 * n_rows and np.array_equal(block["margin"], margin)
    expected = [
        np.bincount(feature_bins, 4 / (1 + np.exp(2 * margin))) for feature_bins in bins
    ]
    assert np.allclose(sums[histograms.RESIDUALS] * unit, expected, rtol=1e-12)


def test_partition_count_is_a_multiple_of_core_count(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    original_sum = training._FitScheduler._sum
    partition_counts = []

    def spy_sum(scheduler, requests):
        partition_counts.append(scheduler._blocks.getNumPartitions())
        return original_sum(scheduler, requests)

    monkeypatch.setattr(training._FitScheduler, "_sum", spy_sum)
    monkeypatch.setattr(training, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(training, "MAX_TASK_ROWS", 100)
    training_set = TrainingSet.of(
        create_noisy_df(spark, 100 * n_cores + 1), Balancing()
    )
    BoostedTrees.fit(training_set, Settings(trees=1, depth=1))
    assert partition_counts == [2 * n_cores]


def test_new_fit_unpacks_and_partitions_blocks_in_one_python_rdd(spark, monkeypatch):
    original_repartition = training._FitScheduler._dealt
    lineages = []

    def spy_repartition(scheduler, fits):
        blocks_rdd = original_repartition(scheduler, fits)
        lineages.append(blocks_rdd.toDebugString().decode())
        return blocks_rdd

    monkeypatch.setattr(training._FitScheduler, "_dealt", spy_repartition)
    BoostedTrees.fit(
        TrainingSet.of(create_noisy_df(spark, 500), Balancing()),
        Settings(trees=1, depth=1),
    )
    assert [
        lineage.partition("ShuffledRDD")[2].count("PythonRDD") for lineage in lineages
    ] == [1]


def test_update_block_drops_sample_masks_only_for_completed_trees():
    rng, n_rows = np.random.default_rng(0), 10_000
    block = {
        "sign": 1.0,
        "weight": 1.0,
        "n_bins": 8,
        "margin": np.zeros(n_rows),
        "n_trees": 35,
    }
    block["bins"] = rng.integers(8, size=(2, n_rows), dtype=np.uint8)
    block["offered"] = rng.integers(2**16, size=(4, n_rows), dtype=np.uint16)
    _, updated_block = training._update_block({0: ([], 35)}, (0, block))
    assert len(pickle.dumps(updated_block)) < len(pickle.dumps(block)) - 3 * n_rows
    request = [], 35, [], [0], 2.0**-30
    assert np.array_equal(
        *(histograms._compute_histograms(b, *request) for b in (block, updated_block))
    )


def test_fits_on_same_training_set_compute_bin_edges_once_per_seed(spark, monkeypatch):
    training_set = TrainingSet.of(create_noisy_df(spark, 500), Balancing())
    original_edges = training._edges
    seeds = []

    def spy_edges(*args):
        seeds.append(args[-1])
        return original_edges(*args)

    def fit(seed: int) -> BoostedTrees:
        return BoostedTrees.fit(training_set, Settings(trees=1, depth=1), seed)

    monkeypatch.setattr(training, "_edges", spy_edges)
    list(map_concurrently(spark, fit, [1, 2, 1, 1], 4))
    assert sorted(seeds) == [1, 2]


def test_each_level_of_deep_tree_traverses_at_most_one_completed_tree(
    spark, monkeypatch
):
    original_sum = training._FitScheduler._sum
    traversed_tree_counts = []

    def spy_sum(scheduler, requests):
        traversed_tree_counts.extend(
            len(recent_trees) for recent_trees, *_ in requests.values()
        )
        return original_sum(scheduler, requests)

    monkeypatch.setattr(training._FitScheduler, "_sum", spy_sum)
    BoostedTrees.fit(
        TrainingSet.of(create_noisy_df(spark, 500), Balancing()),
        Settings(trees=4, depth=6),
    )
    assert max(traversed_tree_counts) == 1


@pytest.mark.parametrize("n_splits", [0, 1, 9, 127, 300])
def test_assign_nodes_matches_root_to_leaf_traversal(n_splits):
    rng = np.random.default_rng(0)
    leaves = [0]
    splits = []
    bins = rng.integers(8, size=(6, 2_000), dtype=np.uint8)
    expected = np.zeros(2_000, int)
    for left_child in range(1, 2 * n_splits, 2):
        leaf_index, feature, split_bin = rng.integers([len(leaves), 6, 7]).tolist()
        splits.append(
            (parent := leaves.pop(leaf_index), feature, split_bin, left_child)
        )
        leaves += [left_child, left_child + 1]
        expected = np.where(
            expected == parent, left_child + (bins[feature] > split_bin), expected
        )
    assert np.array_equal(histograms._assign_nodes(bins, splits), expected)
