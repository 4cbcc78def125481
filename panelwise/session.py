"""Spark session setup for the CLI and a helper for running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep blocks small: each stage allocates a full block, and training runs thousands of stages.
    "spark.broadcast.blockSize": "256k",
    # Recording the call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and `spark.checkpoint.dir` come from spark-submit."""
    builder = SparkSession.builder.appName("panelwise")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def map_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> Iterator[Result]:
    """Yield `func(item)` in input order, submitting Spark jobs from up to `max_workers` threads.

    A single model fit runs many short stages in sequence, leaving most of the cluster idle.
    The threads inherit the caller's job group and tags, so cancellation applies to all their jobs.
    """

    def run(item: Item, wrapper: Callable[[Item], Result]) -> Result:
        return wrapper(item)

    items = list(items)
    # Use one wrapper per item: each holds a single copy of the local properties, which jobs mutate.
    wrappers = [inheritable_thread_target(spark)(func) for _ in items]
    with ThreadPoolExecutor(max(1, max_workers)) as pool:
        yield from pool.map(run, items, wrappers)
