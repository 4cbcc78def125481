"""Confusion counts and decision threshold tuning for the Matthews correlation coefficient (MCC).

These operators take rows with `label` and `score`, and exclude invalid ones from the metrics.
Scores are bucketed between adjacent thresholds and aggregated map-side, so a group of any size
reduces to 52 rows before the shuffle, and every threshold is evaluated from those rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.cells import round_to
from panelwise.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    accuracy,
    class_counts,
    has_valid_label_and_score,
    mcc,
    predict,
)
from panelwise.operators.columns import with_bucket_index
from panelwise.operators.lookup import attach
from panelwise.operators.ranking import window_totals

# Fifty evenly spaced candidate thresholds from 0.1 to 0.9.
THRESHOLDS = (*(0.1 + step * 0.8 / 49 for step in range(49)), 0.9)
# The default threshold is not a candidate, but curves include it because it is the fallback.
BUCKET_BOUNDARIES = sorted([*THRESHOLDS, DEFAULT_THRESHOLD])


def compute_confusion_metrics(
    scores: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each group's confusion counts, `accuracy` and `mcc` at a single threshold."""
    actual_positive = F.col("label") == 1
    predicted_positive = F.col("score") > threshold
    conditions = (
        actual_positive & predicted_positive,
        ~actual_positive & predicted_positive,
        actual_positive & ~predicted_positive,
        ~actual_positive & ~predicted_positive,
    )
    counts = [
        F.count_if(cond).alias(name)
        for cond, name in zip(conditions, CONFUSION_COLUMNS, strict=True)
    ]
    return _with_metrics(
        scores.filter(has_valid_label_and_score()).groupBy(*by).agg(*counts)
    )


def with_score_bucket(scores: DataFrame) -> DataFrame:
    """Filter to valid rows and add `slot`, the number of `BUCKET_BOUNDARIES` below the score."""
    return with_bucket_index(
        scores.filter(has_valid_label_and_score()),
        "slot",
        "score",
        _double_array_sql(BUCKET_BOUNDARIES),
        len(BUCKET_BOUNDARIES),
    )


def count_labels_by_bucket(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives (`n_pos`) and negatives (`n_neg`) per group and non-empty score bucket."""
    return with_score_bucket(scores).groupBy(*by, "slot").agg(*class_counts())


def compute_confusion_curves(bucket_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's confusion counts, `accuracy` and `mcc` at every bucket boundary.

    `threshold_no` is the zero-based candidate index, or null for the fallback threshold.
    """
    entry = F.struct("slot", F.struct("n_pos", "n_neg"))
    dense_counts = (
        bucket_counts.groupBy(*by)
        .agg(F.map_from_entries(F.collect_list(entry)).alias("tally"))
        .filter(F.size("tally") > 0)
        .select(
            "*",
            F.explode(F.sequence(F.lit(0), F.lit(len(BUCKET_BOUNDARIES)))).alias(
                "slot"
            ),
        )
        .selectExpr(
            *by,
            "slot",
            *(f"nvl(tally[slot].{n}, 0) AS {n}" for n in ("n_pos", "n_neg")),
        )
    )
    # Preceding buckets hold the scores at or below the current bucket's lower boundary.
    return _with_metrics(
        window_totals(dense_counts, ["n_pos", "n_neg"], ["slot"], by)
        .filter("slot > 0")
        .selectExpr(
            "*",
            f"element_at({_double_array_sql(BUCKET_BOUNDARIES)}, slot) AS threshold",
        )
        .selectExpr(
            *by,
            f"int(nullif(array_position({_double_array_sql(THRESHOLDS)}, threshold), 0) - 1) AS threshold_no",
            "threshold",
            "n_pos_total - n_pos_before AS true_pos",
            "n_neg_total - n_neg_before AS false_pos",
            "n_pos_before AS false_neg",
            "n_neg_before AS true_neg",
        )
    )


def select_best_threshold(
    curves: DataFrame, by: Sequence[str], metric: str = "mcc"
) -> DataFrame:
    """Select each curve's row with the highest `metric`, rounded to 12 decimals.

    Ties go to the lowest threshold. The fallback is selected only if no candidate exceeds -1.
    """
    rounded_metric = F.when(F.isnull("threshold_no"), -1.0).otherwise(
        round_to(F.col(metric), 12)
    )
    window = Window.partitionBy(*by).orderBy(
        rounded_metric.desc(), F.asc_nulls_first("threshold_no")
    )
    ranked = curves.withColumn("_place", F.row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def sweep_thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's confusion counts, `accuracy` and `mcc` at every candidate threshold."""
    return compute_confusion_curves(count_labels_by_bucket(scores, by), by).filter(
        F.isnotnull("threshold_no")
    )


def tune_threshold(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's best threshold with its confusion counts, `accuracy` and `mcc`."""
    return select_best_threshold(
        compute_confusion_curves(count_labels_by_bucket(scores, by), by), by
    )


def apply_thresholds(
    scores: DataFrame, tuned_thresholds: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the group's tuned `threshold` (or the default) and the `prediction` to each row."""
    return (
        attach(scores, tuned_thresholds.select(*by, "threshold"), by)
        .fillna(DEFAULT_THRESHOLD, ["threshold"])
        .withColumn("prediction", predict(F.col("threshold")))
    )


def tune_on_other_folds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate each `fold` at the threshold tuned on the pooled remaining folds of its group.

    Comparing with `own_mcc`, the MCC at the fold's own best threshold, shows the optimistic bias.
    """
    fold_keys = [*by, "fold"]
    threshold_window = Window.partitionBy(*by, "threshold")
    has_other_folds = F.greatest(*CONFUSION_COLUMNS) > 0
    max_candidate_mcc = F.max(F.when(F.isnotnull("threshold_no"), F.col("mcc")))
    curves = (
        compute_confusion_curves(count_labels_by_bucket(scores, fold_keys), fold_keys)
        .withColumns(
            {
                name: F.sum(name).over(threshold_window) - F.col(name)
                for name in CONFUSION_COLUMNS
            }
        )
        .withColumn("others_mcc", F.when(has_other_folds, mcc()).otherwise(-1.0))
        .withColumn("own_mcc", max_candidate_mcc.over(Window.partitionBy(*fold_keys)))
    )
    return select_best_threshold(curves, fold_keys, "others_mcc").selectExpr(
        *fold_keys,
        "own_mcc",
        "threshold",
        "mcc AS cross_mcc",
        "accuracy AS cross_accuracy",
    )


def pool_confusion_counts(fold_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum confusion counts across folds into four rows per group, one per label and prediction."""

    def build_cell(
        label: int, prediction: int, count_col: str, complement_col: str
    ) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.sum(count_col).alias("n"),
            F.try_divide(
                F.sum(count_col), F.sum(count_col) + F.sum(complement_col)
            ).alias("label_share"),
        )

    cells = F.array(
        build_cell(0, 0, "true_neg", "false_pos"),
        build_cell(0, 1, "false_pos", "true_neg"),
        build_cell(1, 0, "false_neg", "true_pos"),
        build_cell(1, 1, "true_pos", "false_neg"),
    )
    return (
        fold_counts.groupBy(*by)
        .agg(cells.alias("cells"))
        .select(*by, F.inline("cells"))
    )


def _with_metrics(counts: DataFrame) -> DataFrame:
    return counts.withColumns({"accuracy": accuracy(), "mcc": mcc()})


def _double_array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"
