"""Helpers for passing texts and sorted groups to Python workers in size-limited batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwise.llm.arrays import bounded_slices, get_binary_buffers, run_offsets

# Maximum bytes of text per Python batch. A longer text gets its own batch.
BATCH_BYTES = 16 << 20
# Spark's file splits are at least this size, so a small table cannot use all cores.
MIN_SPLIT_BYTES = 4 << 20

BatchFunction = Callable[[pa.Array], Iterable]


def text_bytes(column: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("binary"), F.lit(b""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores. Other inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    is_small = (
        size_bytes < n_cores * MIN_SPLIT_BYTES and 0 < len(df.inputFiles()) < n_cores
    )
    return df.repartition(n_cores) if is_small else df


def text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a binary array into batches of at most `BATCH_BYTES`."""
    return (
        texts[rows]
        for rows in bounded_slices(get_binary_buffers(texts)[1], BATCH_BYTES)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], BatchFunction]
) -> Callable[[], BatchFunction]:
    """Cache the result of `factory` per worker, so that tasks share it and its cached state."""
    # A worker retains a broadcast value for as long as its tasks keep using it.
    cache = spark.sparkContext.broadcast({"start": cloudpickle.dumps(factory)})

    def get_or_create() -> BatchFunction:
        if "function" not in cache.value:
            cache.value["function"] = cloudpickle.loads(cache.value["start"])()
        return cache.value["function"]

    return get_or_create


def add_batch_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    factory: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns declared in `output_ddl`, replacing any with the same names.

    Each task calls `factory` once. The returned function maps a batch of `input_col` values to
    one array or list per output column. All other columns stay in the JVM.
    """
    schema = arrow_schema(output_ddl)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or factory()
            for chunk in (
                [batch] if pa.types.is_nested(batch.type) else text_batches(batch)
            ):
                columns = zip(batch_fn(chunk), schema.types, strict=True)
                arrays = [pa.array(values, data_type) for values, data_type in columns]
                yield pa.StructArray.from_arrays(arrays, schema.names)

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    batch_udf = F.arrow_udf(compute, f"struct<{output_ddl}>").asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, batch_udf(input_col))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def expand(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    factory: Callable[[], BatchFunction],
) -> DataFrame:
    """Like `add_batch_columns`, but the function returns one list array, exploded into rows."""
    array_col = temp_column_name()
    nested_df = add_batch_columns(
        df, input_col, f"{array_col} array<struct<{output_ddl}>>", factory
    )
    return (
        nested_df.drop(*arrow_schema(output_ddl).names)
        .select("*", F.inline(array_col))
        .drop(array_col)
    )


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    batch_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    output_ddl: str,
) -> DataFrame:
    """Apply a function to batches of complete groups, sorted by their numeric keys.

    Intended for millions of groups, where one call per group would be too expensive. The caller
    must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
            if last_group_start:
                yield from batch_fn(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for batch in pending:
            yield from batch_fn(batch)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, output_ddl)
    )
