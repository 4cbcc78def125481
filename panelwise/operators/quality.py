"""Data quality reports on raw panels: rows that cleaning would drop and values left to impute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.cells import count_missing, is_finite
from panelwise.operators.cleaning import clean_all
from panelwise.operators.lookup import attach
from panelwise.schema import GENDER_CODES, INPUTS, KEY, LABEL_CODES, MAX_AGE, MEASURES
from panelwise.sources.storage import checkpoint

PREVIEW_ROWS = 5


def preview(df: DataFrame, n: int = PREVIEW_ROWS, key: str = KEY) -> DataFrame:
    """Return the first and last `n` rows by key, with zero-based `place` and total row count."""
    n_rows = F.lit(df.count()).cast("long")
    value_cols = [name for name in df.columns if name != key]

    def take_ordered(order: Column) -> DataFrame:
        rows = F.sort_array(F.collect_list(F.struct(key, *value_cols))).alias("rows")
        collected = df.orderBy(order).limit(n).agg(rows)
        return collected.select(F.size("rows").alias("size"), F.posexplode("rows"))

    head = take_ordered(F.asc(key)).withColumn("place", F.col("pos").cast("long"))
    tail = take_ordered(F.desc(key)).withColumn(
        "place", n_rows - F.col("size") + F.col("pos")
    )
    return head.union(tail.filter(F.col("place") >= n)).select(
        f"col.{key}",
        "place",
        n_rows.alias("n_rows"),
        *(f"col.{name}" for name in value_cols),
    )


def label_audit(panels: DataFrame) -> DataFrame:
    """Return one row of panel counts before and after dropping unlabelled panels, with reasons."""
    selector = F.col("selector")
    n_before = F.count("*")
    n_after = F.count_if(selector.isin(*LABEL_CODES))
    return panels.agg(
        n_before.alias("n_before"),
        F.count_if(selector.isNull()).alias("n_null"),
        (F.count(selector) - n_after).alias("n_invalid"),
        (n_before - n_after).alias("n_removed"),
        n_after.alias("n_after"),
        *(
            F.count_if(selector == raw).alias(f"n_label_{label}")
            for raw, label in LABEL_CODES.items()
        ),
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, `n_missing`, and the total row count, `n_rows`."""
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in columns),
    )
    by_column = counts.unpivot("n_rows", list(columns), "column_name", "n_missing")
    return by_column.select("column_name", "n_rows", "n_missing")


def missing_by_cause(panels: DataFrame) -> DataFrame:
    """Count the values that each cleaning rule leaves missing, per raw panel column."""
    always_false = F.lit(False)

    def count_causes(
        name: str,
        absent,
        negative=always_false,
        too_old=always_false,
        unmapped=always_false,
    ) -> Column:
        causes = {
            "absent": absent,
            "negative": negative,
            "too_old": too_old,
            "unmapped": unmapped,
        }
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(f"n_{cause}")
                for cause, condition in causes.items()
            ),
        )

    def count_measure_causes(name: str) -> Column:
        value = F.col(name)
        finite = is_finite(value)
        too_old = finite & (value > MAX_AGE) if name == "age" else always_false
        return count_causes(
            name, value.isNull() | ~finite, finite & (value < 0), too_old
        )

    def count_category_causes(name: str, codes: dict) -> Column:
        return count_causes(name, F.isnull(name), unmapped=~F.col(name).isin(*codes))

    category_counts = [
        count_category_causes("gender", GENDER_CODES),
        count_category_causes("selector", LABEL_CODES),
    ]
    counts = F.array(*map(count_measure_causes, MEASURES), *category_counts)
    return (
        panels.agg(counts.alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn(
            "n_missing", F.expr("n_absent + n_negative + n_too_old + n_unmapped")
        )
    )


def missing_patterns(cleaned: DataFrame) -> DataFrame:
    """Count each combination of missing inputs in cleaned, labelled panels."""
    # Grouping by null flags builds the string once per pattern, of which there are at most 1,024.
    counts = checkpoint(
        cleaned.groupBy(*(F.isnull(name).alias(name) for name in INPUTS)).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_label_1"),
        )
    )
    total = counts.agg(F.sum("n_rows").alias("total"))
    missing_cols = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in INPUTS))
    )
    return attach(counts, total, ()).select(
        F.array_join(missing_cols, ",").alias("pattern"),
        F.size(missing_cols).alias("n_gaps"),
        "n_rows",
        "n_label_1",
        (F.col("n_rows") / F.col("total")).alias("share"),
    )


def missing_counts(panels: DataFrame, *by: str | Column) -> DataFrame:
    """Count unlabelled and incomplete raw panels and missing values per group (batch or stream)."""
    return (
        clean_all(panels)
        .withColumn("n_gaps", count_missing(INPUTS))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_panels"),
            F.count_if(F.isnull("label")).alias("n_unlabelled"),
            F.count_if(F.col("n_gaps") > 0).alias("n_incomplete"),
            F.sum("n_gaps").alias("n_missing_cells"),
        )
    )


def site_quality(panels: DataFrame, sites: DataFrame) -> DataFrame:
    """Return `missing_counts` and the site name for every site in either `sites` or `panels`."""
    counts = missing_counts(panels, "site_id")
    missing_share = F.try_divide("n_missing_cells", F.col("n_panels") * len(INPUTS))
    return (
        sites.join(counts, "site_id", "full")
        .fillna(0, counts.columns[1:])
        .withColumn("missing_share", missing_share)
    )
