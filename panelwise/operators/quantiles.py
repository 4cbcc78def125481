"""Exact and approximate quantiles, and box plot statistics derived from them.

Spark's exact `percentile` collects all of a group's distinct values in one task. Here equal values
are counted map-side and the counts are ranked in range slices, so the table is scanned once and no
task holds more than a slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.cells import round_to
from panelwise.functions.names import quoted
from panelwise.operators.columns import fill_missing_summary_rows, unpivot_columns
from panelwise.operators.lookup import attach
from panelwise.operators.ranking import running_totals_from_stored
from panelwise.sources.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def value_counts(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row `(*by, column_name, value, n)` per column and distinct non-missing value."""
    unpivoted = unpivot_columns(frame, columns, by)
    return unpivoted.groupBy(*by, "column_name", "value").agg(F.count("*").alias("n"))


def exact_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the value count `n` and each named quantile, per group and non-empty column.

    Quantile q of n sorted values is interpolated linearly at zero-based position q * (n - 1).
    """
    return _quantiles_from_counts(
        checkpoint(value_counts(frame, columns, by)), levels, by
    )


def sketched_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles in one scan, as `(column_name, level, n, estimate)` per column and level.

    An estimate's rank is off by at most `rank_error * n`. Only fixed-size sketches are shuffled.
    """
    # Double the accuracy to allow for the error introduced by merging sketches.
    accuracy = int(2 / rank_error)
    sketches = frame.agg(
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.count(quoted(name)).alias("n"),
                    F.percentile_approx(quoted(name), list(levels), accuracy).alias(
                        "estimates"
                    ),
                )
                for name in columns
            )
        ).alias("sketches")
    )
    return (
        sketches.select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(levels))).alias("place", "level"))
        .select(
            "column_name", "level", "n", F.get("estimates", "place").alias("estimate")
        )
    )


def box_plots(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group and column.

    Whiskers extend to the furthest values within 1.5 interquartile ranges of the box. Without
    grouping, every column gets a row; with grouping, only columns with values in that group do.
    """
    keys = [*by, "column_name"]
    counts = checkpoint(value_counts(frame, columns, by))
    quartiles = _with_fences(_quantiles_from_counts(counts, QUARTILES, by)).drop("n")
    inlier_filter = "FILTER (WHERE value BETWEEN fence_low AND fence_high)"
    stats = (
        attach(counts, quartiles, keys, None if by else len(columns))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.expr(f"min(value) {inlier_filter} AS whisker_low"),
            F.expr(f"max(value) {inlier_filter} AS whisker_high"),
            F.expr("sum(n) FILTER (WHERE value < fence_low) AS n_low"),
            F.expr("sum(n) FILTER (WHERE value > fence_high) AS n_high"),
        )
    )
    return (stats if by else fill_missing_summary_rows(stats, columns)).fillna(
        0, ["n", "n_low", "n_high"]
    )


def find_outliers(frame: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return each value strictly outside its column's Tukey fences, with the fence it crossed."""
    fences = _with_fences(exact_quantiles(frame, columns, QUARTILES))
    is_low = F.col("value") < F.col("fence_low")
    return (
        attach(
            unpivot_columns(frame, columns, [key]),
            fences,
            ["column_name"],
            len(columns),
        )
        .filter(is_low | (F.col("value") > F.col("fence_high")))
        .select(
            key,
            "column_name",
            F.col("value").alias("reading"),
            F.when(is_low, "low").otherwise("high").alias("direction"),
            F.when(is_low, F.col("fence_low"))
            .otherwise(F.col("fence_high"))
            .alias("fence"),
        )
    )


def upper_tails(frame: DataFrame, columns: Sequence[str], level: float) -> DataFrame:
    """Return each column's `n_values`, quantile `cap`, and count strictly above it, `n_above`."""
    counts = checkpoint(value_counts(frame, columns))
    caps = _quantiles_from_counts(counts, {"cap": level}, ()).drop("n")
    tails = (
        attach(counts, caps, ["column_name"], len(columns))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.max("cap").alias("cap"),
            F.expr("sum(n) FILTER (WHERE value > cap) AS n_above"),
        )
    )
    return fill_missing_summary_rows(tails, columns).fillna(0, ["n_values", "n_above"])


def _quantiles_from_counts(
    counts: DataFrame, levels: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    ranked = running_totals_from_stored(counts, ["n"], ["value"], [*by, "column_name"])
    return ranked.groupBy(*by, "column_name").agg(
        F.sum("n").alias("n"),
        *(_quantile_expr(level).alias(name) for name, level in levels.items()),
    )


def _quantile_expr(level: float) -> Column:
    position = f"(n_total - 1) * {level!r}D"
    lower, upper = (
        f"max(IF(n_before <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def _with_fences(quartiles: DataFrame) -> DataFrame:
    margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns(
        {
            "fence_low": round_to(F.col("q1") - margin, 9),
            "fence_high": round_to(F.col("q3") + margin, 9),
        }
    )
