"""Train and save the study model, and score new patients with the saved model.

A model folder contains `trees`, `settings`, the study's imputation `donors`, and `decision` (the
study medians and the threshold). A tuned model's folder also contains its `search` results.
"""

from collections.abc import Iterable
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.cells import count_missing
from panelwise.functions.draws import DEFAULT_SEED
from panelwise.functions.metrics import CONFUSION_COLUMNS, DEFAULT_THRESHOLD, predict
from panelwise.models.boosting import (
    DEFAULT_HYPERPARAMETERS,
    Balancing,
    BoostedTrees,
    TrainingSet,
    Settings,
)
from panelwise.models.search import FULL_GRID
from panelwise.operators.auc import roc_auc
from panelwise.operators.cleaning import (
    clean_inputs,
    clean_labelled,
    drop_unlabelled,
    recode_label,
)
from panelwise.operators.columns import feature_columns
from panelwise.operators.features import add_ratios
from panelwise.operators.imputation import MedianImputer
from panelwise.operators.lookup import attach
from panelwise.operators.splitting import filter_split, with_holdout_side
from panelwise.operators.thresholds import compute_confusion_metrics
from panelwise.plans.preparation import (
    Options,
    select_model_columns,
    build_scoring_imputer,
    prepare,
    write_prepared,
)
from panelwise.plans.validation import settings_columns, tune_and_refit
from panelwise.schema import FEATURES, KEY, RATIOS
from panelwise.sources.storage import checkpoint, publish, staged
from panelwise.sources.tables import create_local_df


class Fill(StrEnum):
    """How a new patient's missing values are imputed from the study. Medians need no shuffle."""

    NEIGHBOURS = "neighbours"
    MEDIANS = "medians"


def fit_weighted(
    df: DataFrame,
    settings: Settings = DEFAULT_HYPERPARAMETERS,
    seed: int = DEFAULT_SEED,
) -> BoostedTrees:
    """Fit class-weighted boosted trees on all rows. The trees handle missing values natively."""
    return BoostedTrees.fit(TrainingSet.of(df, Balancing.by_weight(df)), settings, seed)


def train_and_score(
    study: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_HYPERPARAMETERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare and scale a raw cohort with any measures, train on a 75% split, and score all rows.

    Writes the `prepared` and `importances` tables to `folder`, preserving the original feature
    names. Returns the prepared table with `side` and `score` columns.
    """
    prepared = write_prepared(study, f"{folder}/prepared", Options(scale=True))
    split = checkpoint(with_holdout_side(prepared, seed=seed))
    model = fit_weighted(filter_split(split, "train"), settings, seed)
    importance_rows = [
        {"feature": name, "importance": value}
        for name, value in model.importances().items()
    ]
    importances = create_local_df(
        study.sparkSession, importance_rows, "feature string, importance double"
    )
    publish(importances, f"{folder}/importances")
    return model.score(split)


def save_study_model(
    study: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_HYPERPARAMETERS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Prepare the raw study, fit a model, and save it with its imputation artifacts."""
    with staged(study.sparkSession, folder) as staging_path:
        model = fit_weighted(checkpoint(prepare(study)), settings, seed)
        _save_model_artifacts(model, DEFAULT_THRESHOLD, study, staging_path)


def save_tuned_model(
    study: DataFrame,
    folder: str,
    grid: Iterable[Settings] = FULL_GRID,
    seed: int = DEFAULT_SEED,
) -> None:
    """Like `save_study_model`, but tune the hyperparameters and threshold on the study first."""
    spark = study.sparkSession
    with staged(spark, folder) as staging_path:
        prepared = checkpoint(prepare(study))
        tuned = tune_and_refit(prepared, Balancing.by_weight(prepared), grid, seed)
        _save_model_artifacts(tuned.model, tuned.threshold(), study, staging_path)
        tuned.search.table(spark).write.parquet(f"{staging_path}/search")


class Scorer:
    """Scores panels using a saved study model and its preprocessing artifacts.

    Set `lasting` to optimise the donor layout for many small calls, such as streaming micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fill: Fill = Fill.NEIGHBOURS,
        lasting: bool = False,
    ):
        self.model = BoostedTrees.load(spark, folder)
        self.threshold, medians = spark.read.parquet(f"{folder}/decision").first()
        self._medians = MedianImputer(medians)
        self._neighbours = None
        if fill == Fill.NEIGHBOURS:
            self._neighbours = build_scoring_imputer(
                spark.read.parquet(f"{folder}/donors"), lasting
            )

    def score(self, panels: DataFrame, key: str = KEY) -> DataFrame:
        """Score raw panels, replacing the input columns with `n_filled`, `score` and `prediction`.

        If present, `selector` is recoded to `label` and does not affect the score.
        """
        if "selector" in panels.columns:
            panels = recode_label(panels)
        input_columns = [name for name in self.model.features if name not in RATIOS]
        cleaned = clean_inputs(panels, key).withColumn(
            "n_filled", count_missing(input_columns)
        )
        if self._neighbours:
            imputed = self._neighbours.transform(cleaned, [key])
        else:
            imputed = self._medians.transform(cleaned)
        scored = self.model.score(add_ratios(imputed))
        return scored.withColumn("prediction", predict(self.threshold)).drop(
            *FEATURES, *input_columns
        )


def write_scores(
    panels: DataFrame, model_folder: str, path: str, fill: Fill = Fill.NEIGHBOURS
) -> DataFrame:
    """Score raw panels with a saved study model, and write the result as a new table."""
    return publish(Scorer(panels.sparkSession, model_folder, fill).score(panels), path)


def write_site_validation(panels: DataFrame, model_folder: str, path: str) -> DataFrame:
    """Evaluate a saved model and threshold per site on labelled raw panels, and write a new table.

    Nothing is fitted on these panels. A null site forms its own group, and `auc` is null for a
    site with only one class.
    """
    scorer = Scorer(panels.sparkSession, model_folder, Fill.MEDIANS)
    by = ["site_id"]
    scores = checkpoint(
        scorer.score(drop_unlabelled(panels)).select(*by, "label", "score")
    )
    site_metrics = attach(
        roc_auc(scores, by), compute_confusion_metrics(scores, by, scorer.threshold), by
    )
    metric_columns = ["n_pos", "n_neg", *CONFUSION_COLUMNS, "accuracy", "mcc", "auc"]
    param_columns = [
        F.lit(scorer.threshold).alias("threshold"),
        *settings_columns(scorer.model.settings),
    ]
    return publish(site_metrics.select(*by, *metric_columns, *param_columns), path)


def _save_model_artifacts(
    model: BoostedTrees, threshold: float, study: DataFrame, folder: str
) -> None:
    spark = study.sparkSession
    donors = select_model_columns(clean_labelled(study)).drop("label")
    model.save(spark, folder)
    donors.write.parquet(f"{folder}/donors")
    medians = MedianImputer.fit(donors, feature_columns(donors)).medians
    decision = {"threshold": threshold, "medians": list(medians.items())}
    schema = "threshold double, medians map<string, double>"
    create_local_df(spark, [decision], schema).write.parquet(f"{folder}/decision")
