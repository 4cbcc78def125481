"""Lookup joins that add per-group values to rows, at any key cardinality and skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.names import quoted
from panelwise.sources.storage import checkpoint

# Broadcast threshold for a lookup table, in numeric values (32 MB as doubles).
BROADCAST_NUMBERS = 4_000_000
# Above that threshold, join keys are salted so that a task gets about this many rows of a group.
ROWS_PER_SALT = 2_000_000
# If a table would need more salts than this in total, each salt holds more rows instead.
# This also bounds the list of hot keys, as fewer groups than this can need multiple salts.
MAX_SALTS = 100_000


class GroupLookup:
    """A lookup table with one fixed-width row per group, computed once and joined on demand.

    Joins are null-safe. Without join keys there is a single `row`, which is added as literals.
    The table is broadcast if its measured size is small enough. Otherwise a salted join is used,
    with every hot key salted in proportion to its row count.

    `width` is the number of numeric values per row, and is required if a column is an array.
    """

    def __init__(
        self, values: DataFrame, join_keys: Sequence[str], width: int | None = None
    ):
        self._on = list(join_keys)
        types = values.dtypes
        if self._on:
            self._values = checkpoint(values)
            self._is_small = is_broadcastable(self._values.count(), width or len(types))
        else:
            self.row = values.first() or dict.fromkeys(values.columns)
            self._literals = {
                name: F.lit(self.row[name]).cast(dtype) for name, dtype in types
            }

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the group's values to each row, or nulls if the group is not in the lookup table."""
        if not self._on:
            return df.withColumns(self._literals)
        if self._is_small:
            return _null_safe_left_join(df, F.broadcast(self._values), self._on)
        return self._attach_salted(df)

    def _attach_salted(self, df: DataFrame) -> DataFrame:
        hot_keys = F.broadcast(compute_salt_counts(df, self._on))
        n_salts = F.coalesce("_salts", F.lit(1))
        hashable_columns = [
            quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        salted = _null_safe_left_join(df, hot_keys, self._on).withColumn(
            "_salt",
            F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_columns), n_salts),
        )
        replicated = _null_safe_left_join(self._values, hot_keys, self._on).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        joined = _null_safe_left_join(
            salted.drop("_salts"), replicated.drop("_salts"), [*self._on, "_salt"]
        )
        return joined.drop("_salt")


def attach(
    df: DataFrame,
    values: DataFrame,
    join_keys: Sequence[str],
    max_rows: int | None = None,
) -> DataFrame:
    """Run a one-off `GroupLookup` join.

    `max_rows`, a known upper bound on the rows in `values`, can avoid the jobs that count them.
    """
    if (
        join_keys
        and max_rows is not None
        and is_broadcastable(max_rows, len(values.columns))
    ):
        return _null_safe_left_join(df, F.broadcast(values), join_keys)
    return GroupLookup(values, join_keys).attach(df)


def compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group that needs more than one salt, with its salt count in `_salts`."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = checkpoint(group_sizes.filter(F.col("_rows") > ROWS_PER_SALT))
    rows_per_salt = max(
        ROWS_PER_SALT, (hot_keys.agg(F.sum("_rows")).first()[0] or 0) / MAX_SALTS
    )
    salt_counts = hot_keys.withColumn("_salts", F.ceil(F.col("_rows") / rows_per_salt))
    return salt_counts.filter("_salts > 1").drop("_rows")


def broadcast_if_small(df: DataFrame, max_rows: int, width: int) -> DataFrame:
    """Add a broadcast hint if `max_rows` rows of `width` values fit the broadcast threshold."""
    return F.broadcast(df) if is_broadcastable(max_rows, width) else df


def is_broadcastable(n_rows: int, width: int) -> bool:
    """Return whether `n_rows` rows of `width` values fit the broadcast threshold."""
    return n_rows * width <= BROADCAST_NUMBERS


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a left equi-join in which null keys match each other."""
    key_aliases = {name: f"_right_{index}" for index, name in enumerate(join_keys)}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, "left").drop(
        *key_aliases.values()
    )
