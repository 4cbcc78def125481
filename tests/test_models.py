"""Model query tests with few trees, on a synthetic cohort where only `sgot` predicts the label."""

import inspect
import math
from dataclasses import replace

import numpy as np
import pytest
from panelwise.models.boosting import (
    UNBALANCED,
    Balancing,
    BoostedTrees,
    TrainingSet,
    Settings,
)
from panelwise.operators.splitting import with_ordered_fold
from panelwise.plans import scoring
from panelwise.queries import modelling
from panelwise.queries.inputs import read_labelled_panels, load_prepared_study
from panelwise.schema import FEATURES, INPUTS
from panelwise.sources.tables import read_table
from tests.made_up import generate_learnable_tables
from tests.support import assert_same_rows, compute_auc, get_executed_plan

FEW_TREES = Settings(trees=6, depth=2, rate=0.2)
TWO_TREES = Settings(trees=2, depth=2)
ONE_TREE = Settings(trees=1, depth=1)


@pytest.fixture(scope="module")
def prepared(spark, learnable):
    return load_prepared_study(spark, learnable)


def fit(df, settings=FEW_TREES, balancing=UNBALANCED) -> BoostedTrees:
    return BoostedTrees.fit(TrainingSet.of(df, balancing), settings)


def test_truncated_model_matches_smaller_model_regardless_of_row_order(prepared):
    params = replace(FEW_TREES, row_share=0.7, feature_share=0.7)
    smaller_model = fit(
        prepared.repartition(5).sortWithinPartitions("tb"), replace(params, trees=3)
    )
    assert_same_rows(
        fit(prepared, params).first_trees(3).score(prepared),
        smaller_model.score(prepared),
    )


def test_save_load_round_trip_preserves_scores(spark, prepared, tmp_path):
    model = fit(prepared)
    model.save(spark, str(tmp_path))
    loaded = BoostedTrees.load(spark, str(tmp_path))
    assert (loaded.settings, loaded.features) == (FEW_TREES, list(FEATURES))
    assert_same_rows(loaded.score(prepared), model.score(prepared))


def test_losses_match_weighted_log_loss_of_scores(prepared):
    balancing = Balancing(positive_weight=3.0)
    model = fit(prepared, balancing=balancing)
    losses = model.log_losses(TrainingSet.of(prepared, balancing))
    for n_trees in (1, 6):
        scores = model.first_trees(n_trees).score(prepared).toPandas()
        true_class_prob = np.where(scores.label == 1, scores.score, 1 - scores.score)
        expected = np.average(-np.log(true_class_prob), weights=1 + 2 * scores.label)
        assert losses[n_trees - 1] == pytest.approx(expected)


def test_single_class_fits_without_splits_and_empty_input_raises(prepared):
    healthy = prepared.where("label = 1")
    assert set(
        fit(healthy, ONE_TREE, Balancing.by_weight(healthy)).importances().values()
    ) == {0}
    with pytest.raises(ValueError, match="no labelled rows"):
        fit(prepared.limit(0))


def test_holdout_accuracy_matches_returned_predictions(spark, learnable, prepared):
    rows = modelling.holdout_evaluate(spark, learnable, FEW_TREES).toPandas()
    assert len(rows) == math.ceil(prepared.count() / 4)
    assert list(rows.prediction) == list(rows.score > 0.5)
    assert np.allclose(rows.accuracy, (rows.prediction == rows.label).mean())
    assert rows.accuracy[0] > 0.75


def test_training_loss_decreases_monotonically(spark, learnable, prepared):
    curve = (
        modelling.boosting_loss_curve(spark, learnable, FEW_TREES)
        .orderBy("n_trees")
        .toPandas()
    )
    assert list(curve.n_trees) == [1, 2, 3, 4, 5, 6]
    assert curve.train_loss.is_monotonic_decreasing and curve.val_loss.min() < 0.6
    assert set(curve.n_train + curve.n_val) == {prepared.count()}


def test_class_weights_centre_scores_on_data_with_missing_values(spark, learnable):
    rows = modelling.fit_boosted_trees(spark, learnable, FEW_TREES).toPandas()
    assert (
        len(rows) == read_labelled_panels(spark, learnable).count()
        and compute_auc(rows) > 0.85
    )
    assert rows.groupby("label").score.mean().mean() == pytest.approx(0.5, abs=0.05)


def test_out_of_fold_scores_cover_every_patient_once(spark, learnable, prepared):
    rows = modelling.out_of_fold_scores(spark, learnable, TWO_TREES).toPandas()
    assert rows.panel_id.nunique() == len(rows) == prepared.count()
    assert rows.fold.nunique() == 10 and compute_auc(rows) > 0.8


def test_scoring_with_median_imputation_has_no_shuffle_join_or_udf(
    spark, learnable, tmp_path
):
    model_dir = str(tmp_path / "model")
    scoring.save_study_model(
        read_table(spark, learnable, "study_panels"), model_dir, TWO_TREES
    )
    scorer = scoring.Scorer(spark, model_dir, scoring.Fill.MEDIANS)
    plan = get_executed_plan(scorer.score(read_table(spark, learnable, "lab_panels")))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Join"))


def test_predictive_feature_has_highest_importance_in_every_fold(spark, learnable):
    rows = modelling.feature_importances(spark, learnable, TWO_TREES).toPandas()
    importances = rows.pivot(index="fold", columns="feature", values="importance")
    assert importances.shape == (10, 12) and np.allclose(importances.sum(axis=1), 1)
    assert set(importances.idxmax(axis=1)) == {"sgot"}


@pytest.mark.parametrize(
    ("query", "variants"),
    [
        (modelling.compare_preparations, {"plain", "clip", "log", "log_scale"}),
        (modelling.compare_balancing, {"none", "weights", "oversample"}),
    ],
)
def test_variants_are_evaluated_on_same_original_rows(
    spark, learnable, prepared, query, variants
):
    rows = query(spark, learnable, TWO_TREES).toPandas()
    rows = rows.eval("pos = true_pos + false_neg\nneg = true_neg + false_pos")
    assert set(rows.variant) == variants and len(rows) == 10 * len(variants)
    folds = rows[["fold", "pos", "neg"]].drop_duplicates()
    assert len(folds) == 10 and folds.pos.sum() + folds.neg.sum() == prepared.count()
    assert (rows.groupby("variant").val_auc.mean() > 0.75).all()


def test_study_model_generalises_to_unseen_patients(spark, learnable):
    rows = modelling.score_routine_panels(spark, learnable, FEW_TREES).toPandas()
    assert (
        len(rows) == len(generate_learnable_tables()["lab_panels"])
        and rows.score.between(0, 1).all()
    )
    assert compute_auc(rows.dropna(subset="label")) > 0.8


def test_duplicate_screening_panels_get_equal_scores_despite_missing_values(
    spark, learnable
):
    rows = modelling.score_screening_panels(spark, learnable, FEW_TREES).toPandas()
    scores = rows.set_index("panel_id").score
    panels = generate_learnable_tables()["screening_panels"]
    assert len(rows) == len(panels) and rows.n_filled.max() == len(INPUTS)
    for original, duplicate in zip(panels, panels[-21:-1], strict=False):
        assert scores[original["panel_id"]] == scores[duplicate["panel_id"]]
