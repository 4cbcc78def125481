"""Test statistics against hand-computed values, and skew handling in running totals and lookups."""

import pytest

from panelwise.functions.metrics import CONFUSION_COLUMNS, mcc
from panelwise.operators import lookup
from panelwise.operators.profiling import class_histograms, correlation_matrix
from panelwise.operators.quantiles import box_plots
from panelwise.operators.ranking import (
    SLICE,
    assign_range_slices,
    running_totals,
    window_totals,
)
from panelwise.operators.thresholds import compute_confusion_metrics, tune_threshold
from tests.support import assert_same_rows, column, get_executed_plan


@pytest.fixture
def six_scores(spark):
    rows = zip([0, 0, 1, 1, 0, 1], [0.1, 0.4, 0.4, 0.8, 0.6, 0.7], strict=True)
    return spark.createDataFrame(list(rows), "label int, score double")


@pytest.fixture
def one_hot_group(spark):
    site_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 40 END AS site"
    return spark.range(2_000, numPartitions=3).selectExpr(
        "id", site_expr, "id % 5 AS n"
    )


def test_tuned_threshold_maximises_mcc(six_scores):
    (best,) = tune_threshold(six_scores, ()).collect()
    assert (best.threshold_no, best.mcc) == pytest.approx((31, 0.707107))


def test_threshold_falls_back_when_all_candidates_misclassify_every_row(spark):
    scores = spark.createDataFrame([(0, 1.0), (1, 0.0)], "label int, score double")
    (best,) = tune_threshold(scores, ()).collect()
    assert (best.threshold_no, best.threshold, best.mcc) == (None, 0.5, -1)


def test_mcc_does_not_overflow(spark):
    counts = spark.createDataFrame(
        [(3 * 10**12, 10**12, 10**12, 3 * 10**12)], list(CONFUSION_COLUMNS)
    )
    assert counts.select(mcc()).first()[0] == pytest.approx(0.5)


def test_box_plot_of_four_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], ["tb"])
    assert box_plots(df, ["tb"]).first() == ("tb", 4, 1.75, 2.5, 4.75, 1, 3, 0, 1)


def test_last_histogram_bin_includes_upper_bound(spark):
    df = spark.createDataFrame([(0.0, 0), (15.0, 0), (30.0, 1)], ["tb", "label"])
    assert column(class_histograms(df, ["tb"]), "bin", order="bin") == [0, 15, 29]


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    rows = [(1.0, 1.0, 0.1), (2.0, 5.0, 0.1), (None, 9.0, 0.1), (4.0, 4.0, 0.1)]
    matrix = correlation_matrix(
        spark.createDataFrame(rows, ["u", "v", "w"]), ["u", "v", "w"]
    )
    u_corr = matrix.filter("column_a = 'u'")
    assert column(u_corr, "r", order="column_b") == pytest.approx(
        [1, 0.576557, None], abs=1e-6
    )


def test_running_totals_split_skewed_group_and_match_window_totals(one_hot_group):
    sliced = assign_range_slices(one_hot_group, ["site", "id"]).collect()
    assert len({row[SLICE] for row in sliced if row.site == 0}) > 1
    args = (one_hot_group, ["n"], ["id"], ["site"])
    assert_same_rows(running_totals(*args), window_totals(*args))


def test_running_totals_avoid_range_shuffle(one_hot_group):
    plan = get_executed_plan(running_totals(one_hot_group, ["n"], ["id"], ["site"]))
    streamed_side, _, _ = plan.partition("BroadcastExchange")
    assert streamed_side.count("Exchange") == 1 and "rangepartitioning" not in plan


def test_salted_join_for_large_lookup_matches_broadcast_join(
    one_hot_group, monkeypatch
):
    totals = one_hot_group.filter("site IS NULL OR site < 30").groupBy("site").count()
    broadcast_result = lookup.attach(one_hot_group, totals, ["site"])
    monkeypatch.setattr(lookup, "BROADCAST_NUMBERS", 10)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    assert_same_rows(
        lookup.attach(one_hot_group, totals, ["site"], max_rows=31), broadcast_result
    )


def test_rows_per_salt_stay_bounded_with_many_hot_keys(one_hot_group, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(lookup, "MAX_SALTS", 20)
    salt_counts = dict(lookup.compute_salt_counts(one_hot_group, ["site"]).collect())
    sizes = dict(one_hot_group.groupBy("site").count().collect())
    assert salt_counts == {0: 10, None: 2}
    assert (
        max(size / salt_counts.get(site, 1) for site, size in sizes.items())
        <= 2_000 / 20
    )
