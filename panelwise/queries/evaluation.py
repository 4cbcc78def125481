"""Queries over the cross-validation logs: `cv_scores`, `cv_trials` and `cv_gains`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.cells import sum_columns
from panelwise.functions.metrics import CONFUSION_COLUMNS, predict
from panelwise.operators import auc, reports, thresholds
from panelwise.operators.splitting import filter_split
from panelwise.sources.tables import read_table

RUN = ("run_id",)
FOLD = ("run_id", "fold")
SIDE = ("run_id", "fold", "side")


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each logged score to a prediction, at its fold's tuned threshold and at 0.5."""
    scores = _scores(spark, folder)
    tuned_thresholds = thresholds.tune_threshold(filter_split(scores, "val"), FOLD)
    predictions = thresholds.apply_thresholds(
        scores.select("score_id", *FOLD, "score"), tuned_thresholds, FOLD
    )
    default_prediction = predict().alias("default_prediction")
    return predictions.select("score_id", "threshold", "prediction", default_prediction)


def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts, accuracy and MCC per run, fold and split at threshold 0.5."""
    return thresholds.compute_confusion_metrics(_scores(spark, folder), SIDE)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC per run, fold and split."""
    return auc.roc_auc(_scores(spark, folder), SIDE)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC AUC per run and split across all folds, with guaranteed bounds."""
    return auc.bounded_roc_auc(_scores(spark, folder), ["run_id", "side"])


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each fold's validation scores at fifty decision thresholds."""
    return thresholds.sweep_thresholds(
        _read_validation_scores(spark, folder), FOLD
    ).drop("accuracy")


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold with the highest MCC on each fold's validation scores."""
    tuned_thresholds = thresholds.tune_threshold(
        _read_validation_scores(spark, folder), FOLD
    )
    n_rows = sum_columns(map(F.col, CONFUSION_COLUMNS)).alias("n")
    return tuned_thresholds.select(*FOLD, n_rows, "threshold_no", "threshold", "mcc")


def fold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report validation accuracy and MCC at each fold's tuned threshold, and training MCC and AUC."""
    return reports.fold_report(_scores(spark, folder), FOLD).drop(
        "threshold_no", *CONFUSION_COLUMNS
    )


def fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of each run's five per-fold metrics."""
    return reports.summarise_folds(fold_report(spark, folder), RUN)


def pooled_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's pooled validation confusion matrix, using each fold's tuned threshold."""
    tuned_thresholds = thresholds.tune_threshold(
        _read_validation_scores(spark, folder), FOLD
    )
    return thresholds.pool_confusion_counts(tuned_thresholds, RUN)


def cross_fold_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each fold at a threshold tuned on the run's other folds, alongside its best MCC."""
    return thresholds.tune_on_other_folds(_read_validation_scores(spark, folder), RUN)


def best_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Select the best hyperparameters per logged search, handling failed and retried fits."""
    return reports.winning_candidates(read_table(spark, folder, "cv_trials"), FOLD)


def overfit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each fold's training metrics with its validation MCC and inner CV AUC."""
    return reports.overfit_gaps(
        fold_report(spark, folder), best_candidates(spark, folder), FOLD
    )


def importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each run's features by mean importance across folds."""
    importances = reports.gain_shares(read_table(spark, folder, "cv_gains"), RUN)
    return reports.rank_features(importances, RUN)


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cv_scores")


def _read_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    return filter_split(_scores(spark, folder), "val")
