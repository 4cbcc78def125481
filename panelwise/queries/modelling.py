"""Queries that train, tune, validate and apply boosted-tree classifiers.

Each takes fixed hyperparameters (`settings`) or a search `grid`. The default grid has 324
candidates, or 24 with oversampling. `panelwise.queries.shortlist` searches only two candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwise.models.boosting import DEFAULT_HYPERPARAMETERS, Balancing, Settings
from panelwise.models.search import FULL_GRID, OVERSAMPLING_GRID, search_grid
from panelwise.operators.features import add_ratios
from panelwise.plans import nested, scoring, validation
from panelwise.plans.scoring import Fill
from panelwise.plans.study import run_study_on_lines
from panelwise.plans.validation import HOLDOUT_SETTINGS
from panelwise.queries.inputs import read_labelled_panels, load_prepared_study
from panelwise.schema import KEY
from panelwise.sources.storage import new_scratch_path
from panelwise.sources.tables import read_table

Grid = Sequence[Settings]


def fit_boosted_trees(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Fit and save class-weighted trees on all labelled routine panels, and score those panels."""
    panels = add_ratios(read_labelled_panels(spark, folder))
    model = scoring.fit_weighted(panels, settings)
    model.save(spark, new_scratch_path(spark, "model"))
    return model.score(panels).select(KEY, "label", "score")


def holdout_evaluate(
    spark: SparkSession, folder: str, settings: Settings = HOLDOUT_SETTINGS
) -> DataFrame:
    """Fit unweighted trees on 75% of the study and return holdout scores and accuracy."""
    return validation.evaluate_holdout(load_prepared_study(spark, folder), settings)


def boosting_loss_curve(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Compute training and validation log loss per iteration, to help choose the tree count."""
    return validation.loss_curve(load_prepared_study(spark, folder), settings)


def out_of_fold_scores(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Return the out-of-fold predicted probability for each study patient."""
    return validation.weighted_cross_fit(
        load_prepared_study(spark, folder), settings
    ).scores()


def feature_importances(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Return the feature importances of each fold's model."""
    return validation.weighted_cross_fit(
        load_prepared_study(spark, folder), settings
    ).importances()


def compare_preparations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Cross-validate baseline, clipped, log-transformed and scaled features on the same folds."""
    study = read_table(spark, folder, "study_panels")
    return validation.compare(validation.preparation_variants(study, settings=settings))


def compare_balancing(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Compare no balancing, class weights and oversampling on the same cross-validation folds."""
    prepared = load_prepared_study(spark, folder)
    return validation.compare(
        validation.balancing_variants(prepared, settings=settings)
    )


def grid_search(spark: SparkSession, folder: str, grid: Grid = FULL_GRID) -> DataFrame:
    """Compute each candidate's three-fold ROC AUC on the study and flag the best one."""
    prepared = load_prepared_study(spark, folder)
    return search_grid(prepared, Balancing.by_weight(prepared), grid).table(spark)


def refit_best_model(
    spark: SparkSession, folder: str, grid: Grid = FULL_GRID
) -> DataFrame:
    """Tune and refit on 75% of the study, save model and search results, and score the holdout."""
    tuned, scores = validation.tune_on_holdout(load_prepared_study(spark, folder), grid)
    tuned.save(spark, new_scratch_path(spark, "model"))
    return scores


def nested_cv_weighted(
    spark: SparkSession, folder: str, grid: Grid = FULL_GRID
) -> DataFrame:
    """Run class-weighted nested cross-validation on the study and return the fold report."""
    prepared = load_prepared_study(spark, folder)
    output_path = new_scratch_path(spark, "nested")
    return nested.weighted_nested_cv(
        prepared, output_path, nested.Protocol(grid)
    ).fold_report


def cohort_importance_ranking(
    spark: SparkSession, folder: str, grid: Grid = FULL_GRID
) -> DataFrame:
    """Rank features by mean importance across the ten models tuned by class-weighted nested CV."""
    prepared = load_prepared_study(spark, folder)
    output_path = new_scratch_path(spark, "nested")
    return nested.weighted_nested_cv(
        prepared, output_path, nested.Protocol(grid)
    ).ranking


def nested_cv_oversampled(
    spark: SparkSession, folder: str, grid: Grid = OVERSAMPLING_GRID
) -> DataFrame:
    """Run nested cross-validation with SMOTE instead of class weights; return the fold report."""
    prepared = load_prepared_study(spark, folder)
    output_path = new_scratch_path(spark, "nested")
    return nested.oversampled_nested_cv(
        prepared, output_path, nested.Protocol(grid)
    ).fold_report


def nested_cv_leak_free(
    spark: SparkSession, folder: str, grid: Grid = FULL_GRID
) -> DataFrame:
    """Run nested cross-validation without data leakage and return the fold report.

    Held-out rows do not influence the imputer, class weight, hyperparameters or threshold.
    """
    cleaned = read_labelled_panels(spark, folder, "study_panels")
    output_path = new_scratch_path(spark, "nested")
    return nested.leak_free_nested_cv(cleaned, output_path, nested.Protocol(grid))


def run_full_study(
    spark: SparkSession, folder: str, grid: Grid = FULL_GRID
) -> DataFrame:
    """Run the full study on the CSV exports and return its cross-validation metrics."""
    lines = read_table(spark, folder, "panel_lines")
    return run_study_on_lines(
        lines, new_scratch_path(spark, "study"), nested.Protocol(grid)
    )


def validate_final_model(
    spark: SparkSession, folder: str, grid: Grid = FULL_GRID
) -> DataFrame:
    """Tune and save one model and threshold on the study, then evaluate them per site."""
    output_path = new_scratch_path(spark, "validation")
    scoring.save_tuned_model(
        read_table(spark, folder, "study_panels"), f"{output_path}/model", grid
    )
    panels = read_table(spark, folder, "lab_panels")
    return scoring.write_site_validation(
        panels, f"{output_path}/model", f"{output_path}/sites"
    )


def score_routine_panels(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Score all routine panels in one pass with the saved study model and median imputation."""
    scores = _score_with_study_model(
        spark, folder, "lab_panels", settings, Fill.MEDIANS
    )
    return scores.select(KEY, "site_id", "label", "score", "prediction")


def score_screening_panels(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Score new, undiagnosed patients with the saved study model."""
    scores = _score_with_study_model(
        spark, folder, "screening_panels", settings, Fill.NEIGHBOURS
    )
    return scores.select(KEY, "n_filled", "score", "prediction")


def _score_with_study_model(
    spark: SparkSession, folder: str, table: str, settings: Settings, fill: Fill
) -> DataFrame:
    output_path = new_scratch_path(spark, "scoring")
    scoring.save_study_model(
        read_table(spark, folder, "study_panels"), f"{output_path}/model", settings
    )
    panels = read_table(spark, folder, table)
    return scoring.write_scores(
        panels, f"{output_path}/model", f"{output_path}/scores", fill
    )
