"""Skew handling for duplicate rows, which share a key and text and so always hash identically.

A shuffle would send all duplicates of a row to one task, and a join would repeat every match for
each duplicate.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import temp_column_name
from panelwise.operators.lookup import attach
from panelwise.sources.storage import materialise


class DuplicateSplit(NamedTuple):
    """Unique rows (`alone`), duplicated rows (`twins`) and the deduplicated table (`distinct`)."""

    alone: DataFrame
    twins: DataFrame
    distinct: DataFrame


def split_duplicates(df: DataFrame, key: str, text: str) -> DuplicateSplit:
    """Split `df` into unique and duplicate rows by null-safe key and text, keeping its columns.

    Duplicates are counted and combined map-side, before any shuffle. If all keys are unique, only
    the key column is read here, and the optimiser prunes the empty `twins` from every plan.
    """
    key_col = temp_column_name()
    checksum_col = temp_column_name()
    is_duplicate_col = temp_column_name()
    keyed_df = df.withColumns({key_col: F.col(key), checksum_col: F.xxhash64(text)})

    def find_duplicate_keys(*columns: str) -> DataFrame:
        return (
            keyed_df.groupBy(*columns)
            .agg((F.count("*") > 1).alias(is_duplicate_col))
            .filter(F.col(is_duplicate_col))
        )

    if not find_duplicate_keys(key_col).count():
        return DuplicateSplit(df, df.filter(F.lit(False)), df)
    keyed_df = attach(
        keyed_df, find_duplicate_keys(key_col, checksum_col), [key_col, checksum_col]
    )
    unique_df = keyed_df.filter(F.isnull(is_duplicate_col))
    duplicates_df = keyed_df.filter(F.col(is_duplicate_col))
    distinct_df = unique_df.union(duplicates_df.dropDuplicates([key_col, checksum_col]))
    return DuplicateSplit(
        *(
            part.drop(key_col, checksum_col, is_duplicate_col)
            for part in (unique_df, duplicates_df, distinct_df)
        )
    )


def salt_duplicates(df: DataFrame, weight: Column, max_weight: int) -> DataFrame:
    """Salt the hash column `lot` if rows sharing a value have a total weight above `max_weight`.

    If no such group exists, `df` is returned unchanged. Otherwise every row gets its own salt.
    The salt depends on row order, so the result is materialised to stay stable across task retries.
    """
    group_stats = df.groupBy("lot").agg(
        F.count("*").alias("n_rows"), F.sum(weight).alias("weight")
    )
    if not group_stats.filter(
        (group_stats.n_rows > 1) & (group_stats.weight > max_weight)
    ).count():
        return df
    return materialise(
        df.withColumn("lot", F.xxhash64("lot", F.monotonically_increasing_id()))
    )
