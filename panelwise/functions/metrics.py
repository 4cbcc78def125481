"""Binary classification predictions and metrics. Label 1 is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwise.functions.cells import is_finite, within

DEFAULT_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("true_pos", "false_pos", "false_neg", "true_neg")


def has_valid_label_and_score() -> Column:
    """Check that `label` is 0 or 1 and `score` is finite."""
    return F.col("label").isin(0, 1) & is_finite(F.col("score"))


def predict(threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if `score` exceeds the threshold, else 0; null if it is missing or non-finite."""
    return (within(F.col("score")) > threshold).cast("int")


def class_counts() -> list[Column]:
    """Return the aggregates `n_pos` and `n_neg`, which count rows with label 1 and label 0."""
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("n_pos"),
        F.count_if(label == 0).alias("n_neg"),
    ]


def accuracy() -> Column:
    """Compute accuracy from a row's confusion matrix counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return F.try_divide(tp + tn, tp + fp + fn + tn)


def mcc() -> Column:
    """Compute the Matthews correlation from a row's confusion counts; 0 if the denominator is 0."""
    # Cast to double: the four-way integer product would overflow at about 110,000 rows.
    tp, fp, fn, tn = (F.col(name).cast("double") for name in CONFUSION_COLUMNS)
    denominator = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    ratio = F.when(denominator > 0, (tp * tn - fp * fn) / denominator).otherwise(0.0)
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
