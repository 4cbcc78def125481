"""Profiling statistics for the study's charts: histograms, correlations and category counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.bins import HISTOGRAM_BINS, bin_edge, equal_width_bin
from panelwise.functions.names import named
from panelwise.operators.imputation import fill_with_mode
from panelwise.operators.lookup import attach
from panelwise.sources.tables import create_local_df

Ranges = Mapping[str, tuple[float, float] | None]


def value_ranges(frame: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return each column's minimum and maximum, padded by 0.5 on each side if they are equal."""
    min_max = frame.agg(
        *(F.array(F.min(c), F.max(c)) for c in map(named, columns))
    ).first()

    def to_range(low: float | None, high: float | None) -> tuple[float, float] | None:
        if low is None:
            return None
        return (low - 0.5, high + 0.5) if low == high else (float(low), float(high))

    return {
        name: to_range(*bounds) for name, bounds in zip(columns, min_max, strict=True)
    }


def bin_counts(
    frame: DataFrame, ranges: Ranges, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values per `column_name`, `bin` and `label` in a batch or streaming DataFrame.

    Out-of-range values fall in bins -1 and `bins`. Columns without a range are omitted.
    """
    bin_cols = [
        (
            equal_width_bin(name, *bounds, bins) if bounds else F.lit(None).cast("int")
        ).alias(name)
        for name, bounds in ranges.items()
    ]
    return (
        frame.unpivot("label", bin_cols, "column_name", "bin")
        .groupBy("column_name", "bin", "label")
        .agg(F.count("*").alias("n"))
        .filter(F.isnotnull("bin"))
    )


def class_histograms(
    frame: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms per label with shared bin edges, omitting empty bins."""
    ranges = value_ranges(frame, columns)
    rows = [{"column_name": name, "span": bounds} for name, bounds in ranges.items()]
    ranges_df = create_local_df(
        frame.sparkSession, rows, "column_name string, span array<double>"
    )
    bin_index = F.col("bin")
    low = F.col("span")[0]
    high = F.col("span")[1]
    return attach(
        bin_counts(frame, ranges, bins), ranges_df, ["column_name"], len(columns)
    ).select(
        "column_name",
        "bin",
        "label",
        bin_edge(bin_index, low, high, bins).alias("bin_low"),
        bin_edge(bin_index + 1, low, high, bins).alias("bin_high"),
        "n",
    )


def pair_correlations(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` and `n` for column indices `a <= b`, on batch or streaming input.

    Each pair uses the rows in which both columns are present. Moments are merged map-side, so
    only one row per pair and task is shuffled. `F.corr` would fail on a constant column.
    """
    indices = range(len(columns))
    pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a in indices for b in indices[a:]
    )
    values = F.array(*(named(name).cast("double") for name in columns))
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        frame.select(values.alias("row"))
        .selectExpr("row", f"inline(array({pairs_sql}))")
        .selectExpr("a", "b", "row[a] AS x", "row[b] AS y")
        .dropna(subset=["x", "y"])
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"), F.when(both_vary, correlation).alias("r"))
    )


def full_matrix(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand `pair_correlations` output to one row per ordered pair of column names."""
    entries = [
        {"column_a": name_a, "column_b": name_b, "a": min(a, b), "b": max(a, b)}
        for a, name_a in enumerate(columns)
        for b, name_b in enumerate(columns)
    ]
    schema = "column_a string, column_b string, a int, b int"
    matrix = create_local_df(pairs.sparkSession, entries, schema)
    r = F.col("r")
    is_perfect = (F.col("a") == F.col("b")) | (F.abs(r) > 1)
    return attach(matrix, pairs, ["a", "b"], len(entries)).select(
        "column_a",
        "column_b",
        F.zeroifnull("n").alias("n"),
        F.when(is_perfect, F.signum(r)).otherwise(r).alias("r"),
    )


def correlation_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise-complete Pearson correlations; null where either column is constant."""
    return full_matrix(pair_correlations(frame, columns), columns)


def category_by_class(frame: DataFrame, column: str) -> DataFrame:
    """Count rows per category and label; `n_filled` counts those imputed with the mode."""
    return (
        fill_with_mode(frame, column)
        .groupBy(column, "label")
        .agg(F.count("*").alias("n"), F.count_if("was_missing").alias("n_filled"))
    )
