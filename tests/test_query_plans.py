"""Tests for the physical plan properties that determine whether a query scales."""

import pytest

from panelwise.queries.catalogue import QUERIES


@pytest.fixture
def plan_of(spark, small, capsys):
    """Return a function that captures a query's plan on tables too large for a single task."""

    def explain(name: str) -> str:
        QUERIES[name](spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["ratio_features", "assemble_features", "robust_scale", "class_weights"],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["approx_smote_oversample", "threshold_sweep", "fold_report", "box_outliers"],
)
def test_queries_avoid_cross_joins_row_udfs_and_single_partition_stages(plan_of, name):
    plan = plan_of(name)
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert operator not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(side,val)" in plan_of("best_threshold")
    plan = plan_of("stratified_folds")
    assert (
        "In(selector, [1,2])" in plan and "struct<panel_id:bigint,selector:int>" in plan
    )
