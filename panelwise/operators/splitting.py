"""Hold-out splits and cross-validation folds of exact sizes.

Assignments depend only on the seed, the keys and the labels, never on storage order or the
cluster. `randomSplit` and `sampleBy` give neither exact sizes nor that guarantee.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.cells import sum_columns
from panelwise.functions.draws import DEFAULT_SEED
from panelwise.functions.names import quoted
from panelwise.operators.ranking import running_totals, random_order_running_totals
from panelwise.schema import KEY
from panelwise.sources.storage import checkpoint

VALIDATION_SHARE = 0.25
OUTER_FOLDS = 10
INNER_FOLDS = 3


def split_label(is_held_out: Column) -> Column:
    """Return `'val'` for held-out rows and `'train'` otherwise."""
    return F.when(is_held_out, "val").otherwise("train")


def filter_split(rows: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return rows.filter(F.col("side") == split)


def with_holdout_side(
    rows: DataFrame,
    share: float = VALIDATION_SHARE,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
) -> DataFrame:
    """Add `side`, assigning an unstratified sample of exactly `ceil(share * n)` rows to `'val'`."""
    if not 0 < share < 1:
        raise ValueError("the validation share must lie strictly between 0 and 1")
    ranked = random_order_running_totals(
        rows.withColumn("_rows", F.lit(1)), ["_rows"], key, seed, "holdout"
    )
    is_held_out = F.col("_rows_before") < F.col("_rows_total") * F.lit(
        Decimal(str(share))
    )
    return _select_original_with(ranked, rows, split_label(is_held_out).alias("side"))


def with_stratified_fold(
    rows: DataFrame,
    n_folds: int = OUTER_FOLDS,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
) -> DataFrame:
    """Assign `fold` round-robin to the label 0 rows, then the label 1 rows, each in random order.

    Fold sizes differ by at most one, overall and per label.
    """
    _check_fold_count(n_folds)
    ranked = random_order_running_totals(
        _with_class_flags(rows), ["_zeros", "_ones"], key, seed, "folds"
    )
    position = _value_by_label(
        F.col("_zeros_before"), F.col("_zeros_total") + F.col("_ones_before")
    )
    return _select_original_with(
        ranked, rows, (position % n_folds).cast("int").alias("fold")
    )


def with_ordered_fold(
    rows: DataFrame,
    n_folds: int = INNER_FOLDS,
    key: str = KEY,
    by: Sequence[str] = (),
    name: str = "fold",
) -> DataFrame:
    """Add a stratified, unshuffled fold by splitting each label's rows into contiguous key ranges.

    Each range holds as many rows as round-robin assignment would give its fold.
    """
    _check_fold_count(n_folds)
    ranked = running_totals(_with_class_flags(rows), ["_zeros", "_ones"], [key], by)
    n_zeros = F.col("_zeros_total")
    n_ones = F.col("_ones_total")

    def get_fold_start(fold: int, n_rows: Column) -> Column:
        remainder = n_rows % n_folds
        return F.floor((n_rows - remainder) / n_folds) * fold + F.least(
            remainder, F.lit(fold)
        )

    def is_in_or_after_fold(fold: int) -> Column:
        zeros_start = get_fold_start(fold, n_zeros)
        return _value_by_label(
            F.col("_zeros_before") >= zeros_start,
            F.col("_ones_before")
            >= get_fold_start(fold, n_zeros + n_ones) - zeros_start,
        ).cast("int")

    return _select_original_with(
        ranked,
        rows,
        sum_columns(map(is_in_or_after_fold, range(1, n_folds))).alias(name),
    )


def with_round_robin_fold(
    rows: DataFrame, n_folds: int = OUTER_FOLDS, key: str = KEY
) -> DataFrame:
    """Assign `fold` round-robin in label and key order, so no seed is needed."""
    _check_fold_count(n_folds)
    ranked = running_totals(
        rows.withColumn("_rows", F.lit(1)), ["_rows"], ["label", key]
    )
    return _select_original_with(
        ranked, rows, (F.col("_rows_before") % n_folds).cast("int").alias("fold")
    )


def explode_fold_splits(folds_df: DataFrame, n_folds: int = OUTER_FOLDS) -> DataFrame:
    """Repeat each row per `fold`, setting `side` to `'val'` in its assigned fold, else `'train'`."""
    exploded = folds_df.withColumnRenamed("fold", "_own_fold").withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))
    )
    split = split_label(F.col("fold") == F.col("_own_fold"))
    return exploded.withColumn("side", split).drop("_own_fold")


def nested_folds(
    rows: DataFrame,
    outer_folds: int = OUTER_FOLDS,
    inner_folds: int = INNER_FOLDS,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
) -> DataFrame:
    """Assign each row a `side` in every `outer_fold`, plus an `inner_fold` for training rows."""
    folds_df = checkpoint(with_stratified_fold(rows, outer_folds, seed, key))
    splits_df = explode_fold_splits(folds_df, outer_folds).withColumnRenamed(
        "fold", "outer_fold"
    )
    train_df = with_ordered_fold(
        filter_split(splits_df, "train"),
        inner_folds,
        key,
        by=["outer_fold"],
        name="inner_fold",
    )
    return train_df.unionByName(
        filter_split(splits_df, "val"), allowMissingColumns=True
    )


def _select_original_with(
    ranked: DataFrame, rows: DataFrame, new_col: Column
) -> DataFrame:
    """Select the original columns of `rows` from `ranked`, plus `new_col`."""
    return ranked.select(*map(quoted, rows.columns), new_col)


def _check_fold_count(n_folds: int) -> None:
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")


def _with_class_flags(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"_zeros": 1 - F.col("label"), "_ones": F.col("label")})


def _value_by_label(if_zero: Column, if_one: Column) -> Column:
    return F.when(F.col("label") == 0, if_zero).when(F.col("label") == 1, if_one)
