"""Running totals and row positions that avoid processing a whole group in one task.

A window over a group runs in a single task. Here the rows are range-partitioned into slices: each
slice gets its own window, and is then offset by the totals of the preceding slices.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelwise.functions.draws import uniform
from panelwise.functions.names import named, quoted
from panelwise.operators.columns import with_bucket_index
from panelwise.operators.lookup import attach
from panelwise.sources.storage import checkpoint

SLICE = "_slice"
SPAN = "_span"
SLICES_PER_PARTITION = 8
SAMPLE_ROWS_PER_SLICE = 16
# Limits the size of the collected sample and the number of range bounds sent to every task.
MAX_SLICES = 1 << 16


def assign_range_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `SLICE`, numbering consecutive, balanced ranges of the sort order, without a shuffle.

    The range bounds are sampled and do not affect results. Rows equal to a bound get their own
    odd-numbered slice. Only those slices can be skewed; `SPAN` is their size in regular slices.
    """
    fields = (named(name).alias(f"field_{i}") for i, name in enumerate(order))
    keyed = df.withColumn("_key", F.struct(*fields))
    bound_counts = Counter(_sample_range_bounds(keyed.select("_key")))
    bounds = F.from_json(
        F.lit(f"[{','.join(bound_counts)}]"), ArrayType(keyed.schema["_key"].dataType)
    )
    bucketed = with_bucket_index(
        keyed.withColumn("_cuts", bounds), SLICE, "_key", "_cuts", len(bound_counts)
    )
    is_on_bound = F.get("_cuts", SLICE).eqNullSafe(F.col("_key"))
    span = F.get(
        F.from_json(F.lit(str(list(bound_counts.values()))), "array<int>"), SLICE
    )
    slice_id = 2 * F.col(SLICE) + is_on_bound.cast("int")
    span = F.when(is_on_bound, span).otherwise(1)
    return bucketed.withColumns({SLICE: slice_id, SPAN: span}).drop("_key", "_cuts")


def window_totals(
    df: DataFrame, value_cols: Sequence[str], order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute `running_totals` with a single window, for groups known to be of bounded size."""
    window_sql = f"PARTITION BY {', '.join(by) or 0} ORDER BY {', '.join(order)}"
    window_prefix = f"{window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return df.selectExpr(
        "*",
        *(
            f"nvl(sum({c}) OVER ({window_prefix} 1 PRECEDING), 0) AS {c}_before"
            for c in value_cols
        ),
        *(
            f"sum({c}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {c}_total"
            for c in value_cols
        ),
    )


def running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_before`, summed over the group's preceding rows, and `<column>_total`.

    `order` must be unique within a group. The rows are shuffled once. Single-partition input
    is not sliced.
    """
    return running_totals_from_stored(checkpoint(df), value_cols, order, by)


def running_totals_from_stored(
    materialised_df: DataFrame,
    value_cols: Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `running_totals` on a DataFrame the caller has already materialised for reuse."""
    if materialised_df.rdd.getNumPartitions() <= 1:
        return window_totals(materialised_df, value_cols, order, by)
    sliced = assign_range_slices(materialised_df, [*by, *order]).drop(SPAN)
    return _sliced_totals(sliced, 2 * _n_slices(materialised_df), value_cols, order, by)


def random_order_running_totals(
    df: DataFrame, value_cols: Sequence[str], key: str, seed: int, salt: str
) -> DataFrame:
    """Compute `running_totals` in a random order determined by the seed, salt and unique key.

    The random values are uniform, so equal-width slices are balanced without any sampling.
    """
    n_slices = _n_slices(df)
    randomised = df.withColumn("_draw", uniform(key, seed, salt))
    sliced = randomised.selectExpr("*", f"floor(_draw * {n_slices}) AS {SLICE}")
    return _sliced_totals(sliced, n_slices, value_cols, ["_draw", key], ()).drop(
        "_draw"
    )


def _n_slices(df: DataFrame) -> int:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(n_partitions * SLICES_PER_PARTITION, MAX_SLICES)


def _sample_range_bounds(keys: DataFrame) -> list[str]:
    """Return evenly spaced sample quantiles of `_key` as JSON, ascending. Frequent keys repeat."""
    n = _n_slices(keys)
    sample = keys.sample(
        min(1.0, n * SAMPLE_ROWS_PER_SLICE / max(keys.count(), 1)), seed=0
    )
    sorted_keys = sample.agg(F.sort_array(F.collect_list("_key")).alias("keys"))
    bounds_sql = f"transform(sequence(1L, {n - 1}), i -> to_json(get(keys, int(i * size(keys) / {n}))))"
    return sorted_keys.selectExpr(f"array_compact({bounds_sql})").first()[0]


def _sliced_totals(
    sliced: DataFrame,
    n_slices: int,
    value_cols: Sequence[str],
    order: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    keys = [*by, SLICE]
    slice_totals = sliced.groupBy(*keys).agg(
        F.expr("1 AS _slices"), *(F.expr(f"sum({c}) AS {c}") for c in value_cols)
    )
    offsets = (
        window_totals(slice_totals, ["_slices", *value_cols], [SLICE], by)
        .filter("_slices_total > 1")
        .selectExpr(
            *keys,
            *(f"{c}_before AS _{c}_shift" for c in value_cols),
            *(f"{c}_total AS _{c}_overall" for c in value_cols),
        )
    )
    # Only a slice's first and last groups can span other slices and therefore need an offset.
    joined = attach(
        window_totals(sliced, value_cols, order, keys), offsets, keys, 2 * n_slices
    )
    return joined.selectExpr(
        *(quoted(name) for name in sliced.columns if name != SLICE),
        *(f"{c}_before + nvl(_{c}_shift, 0) AS {c}_before" for c in value_cols),
        *(f"nvl(_{c}_overall, {c}_total) AS {c}_total" for c in value_cols),
    )
