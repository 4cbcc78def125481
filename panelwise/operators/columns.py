"""Helpers for validating, selecting and reshaping DataFrame columns."""

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelwise.functions.names import quoted
from panelwise.schema import INPUTS, KEY, NON_FEATURE_COLUMNS, RATIOS

log = logging.getLogger(__name__)


def require_columns(df: DataFrame, columns: Iterable[str], step: str) -> None:
    """Raise `ValueError` if any column required by `step` is missing from the DataFrame."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{step} needs the absent column(s) {', '.join(missing)}")


def available_columns(df: DataFrame, columns: Sequence[str], step: str) -> list[str]:
    """Return the requested columns that exist, logging a warning for each missing one."""
    existing = df.columns
    for name in columns:
        if name not in existing:
            log.warning("%s skips the absent column %s", step, name)
    return [name for name in columns if name in existing]


def feature_columns(df: DataFrame, key: str = KEY) -> list[str]:
    """Return the feature columns in order: standard inputs, extra numeric columns, then ratios.

    The key and `NON_FEATURE_COLUMNS`, including the diagnosis, are excluded.
    """
    types = {field.name: field.dataType for field in df.schema}
    known = {key, *NON_FEATURE_COLUMNS, *INPUTS, *RATIOS}
    extra = [
        name
        for name in types
        if name not in known and isinstance(types[name], NumericType)
    ]
    return [name for name in (*INPUTS, *extra, *RATIOS) if name in types]


def measure_columns(df: DataFrame, key: str = KEY) -> list[str]:
    """Return the measured feature columns, excluding gender and the derived ratios."""
    return [
        name for name in feature_columns(df, key) if name not in ("gender", *RATIOS)
    ]


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `(*id_columns, column_name, value)` rows, dropping nulls."""
    value_columns = [
        F.expr(f"double({name}) AS {name}") for name in map(quoted, columns)
    ]
    long_df = df.unpivot(
        [quoted(name) for name in id_columns], value_columns, "column_name", "value"
    )
    return long_df.filter(F.isnotnull("value"))


def fill_missing_summary_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls to a per-column summary for each column that had no values."""
    names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    aggs = [F.max(name).alias(name) for name in df.columns if name != "column_name"]
    return (
        df.unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*aggs)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_bucket_index(
    df: DataFrame, output_col: str, value: str, edges: str, n_edges: int
) -> DataFrame:
    """Add a bucket index: the count of entries in ascending array `edges` strictly below `value`.

    The binary search is unrolled into projections so that it stays within whole-stage codegen.
    """
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(n_edges.bit_length())):
        probe_idx = f"{output_col} + {2**power}"
        step_expr = f"IF(try_element_at({edges}, {probe_idx}) < {value}, {probe_idx}, {output_col})"
        df = df.withColumn(output_col, F.expr(step_expr))
    return df
