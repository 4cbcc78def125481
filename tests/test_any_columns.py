"""Tests that every stage supports extra measures and column names that need SQL escaping."""

import pytest
from pyspark.sql import functions as F

from panelwise.models.boosting import OVERSAMPLED, TrainingSet, Settings
from panelwise.operators.imputation import column_roles
from panelwise.operators.profiling import class_histograms, correlation_matrix
from panelwise.operators.quantiles import box_plots
from panelwise.plans import scoring
from panelwise.plans.preparation import Options, prepare
from panelwise.sources.tables import read_table
from tests.support import assert_same_rows, compute_auc

SPECIAL_COLUMN_NAMES = {
    "ag": "A/G Ratio",
    "ggt": "GGT (U/l)",
    "ward": "ward.no `it's` {x}",
}
FEW_TREES = Settings(trees=3, depth=2)


@pytest.fixture(scope="module")
def plain(spark, learnable):
    """Return a cohort with two extra synthetic measures, of which `ggt` leaks the label."""
    study = read_table(spark, learnable, "study_panels").withColumnRenamed(
        "ag_ratio", "ag"
    )
    ggt = "IF(panel_id % 29 = 0, -1, pmod(panel_id, 50) + IF(selector = 1, 60, 0))"
    return study.withColumns(
        {"ggt": F.expr(ggt), "ward": F.expr("nullif(pmod(panel_id, 4), 0)")}
    )


@pytest.fixture(scope="module")
def odd(plain):
    return plain.withColumnsRenamed(SPECIAL_COLUMN_NAMES)


def test_prepare_is_independent_of_column_and_key_names(plain, odd):
    options = Options(clip=True, scale=True)
    prepared = prepare(
        odd.withColumnRenamed("panel_id", "case_no"), options, key="case_no"
    )
    expected = prepare(plain, options).withColumnsRenamed(
        SPECIAL_COLUMN_NAMES | {"panel_id": "case_no"}
    )
    assert_same_rows(prepared, expected)
    assert not any(values.null_count for values in prepared.toArrow().columns)
    training_set = TrainingSet.of(prepared, OVERSAMPLED, key="case_no")
    assert (
        set(SPECIAL_COLUMN_NAMES.values()) < set(training_set.features)
        and "case_no" not in training_set.features
    )
    assert training_set.frame.count() == 2 * prepared.where("label = 0").count()


def test_training_and_feature_importances_include_extra_measures(spark, odd, tmp_path):
    scored = scoring.train_and_score(odd, str(tmp_path), FEW_TREES).toPandas()
    importances = dict(spark.read.parquet(str(tmp_path / "importances")).collect())
    assert (
        len(importances) == 14
        and set(SPECIAL_COLUMN_NAMES.values()) < importances.keys()
    )
    assert max(importances, key=importances.get) == SPECIAL_COLUMN_NAMES["ggt"]
    assert compute_auc(scored[scored.side == "val"]) > 0.95
    assert scored[SPECIAL_COLUMN_NAMES["ggt"]].median() == 0


def test_saved_model_imputes_and_scores_extra_measures(spark, odd, tmp_path):
    scoring.save_study_model(odd, str(tmp_path / "model"), FEW_TREES)
    for strategy in scoring.Fill:
        scores = scoring.Scorer(spark, str(tmp_path / "model"), strategy).score(odd)
        assert compute_auc(scores.where("label IS NOT NULL").toPandas()) > 0.95


@pytest.mark.parametrize(
    "profile", [box_plots, class_histograms, correlation_matrix, column_roles]
)
def test_profiling_supports_special_column_names(spark, profile):
    df = spark.range(9).selectExpr(
        "id % 2 AS label", *(f"id AS {name}" for name in SPECIAL_COLUMN_NAMES)
    )
    rows = profile(
        df.withColumnsRenamed(SPECIAL_COLUMN_NAMES), list(SPECIAL_COLUMN_NAMES.values())
    ).collect()
    assert {row[0] for row in rows} == set(SPECIAL_COLUMN_NAMES.values())
