"""Shared storage utilities for reliable checkpoints and atomic writes.

Existing output is never overwritten or deleted. A table is written to a hidden staging folder and
then renamed, so the file system must support atomic folder renames, as Structured Streaming's
checkpoints also require.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

_folder_lock = threading.Lock()
_created_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "checkpoints_made", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder until exit.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_folder or _create_temp_folder(sc.master))
    return configured_folder or sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="panelwise-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary path from `new_scratch_path`, and delete it when the block exits."""
    path = new_scratch_path(spark, name)
    try:
        yield path
    finally:
        fs, hadoop_path = _hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    checkpointed = frame.checkpoint()
    if (checkpoint_paths := _created_checkpoints.get()) is not None:
        checkpoint_paths.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


@contextmanager
def short_lived_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Track the checkpoints this thread creates inside the block, and delete them on exit."""
    checkpoint_paths: list[str] = []
    token = _created_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _created_checkpoints.reset(token)
        for path in checkpoint_paths:
            fs, hadoop_path = _hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


class Workspace:
    """Manages a job's intermediate Parquet tables in the shared folder.

    Like a checkpoint, a stored table survives executor loss. Unlike one, it is compressed, supports
    column pruning, and is deleted deterministically: on `release`, or when a `with` block exits.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str] | None = None):
        self._spark = spark
        self._options = dict(options or {})
        self._paths: dict[DataFrame, str] = {}

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialise a DataFrame as Parquet, cleaning up its shuffle files right after the write."""
        spark = self._spark
        path = new_scratch_path(self._spark, "table")
        previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            frame.write.options(**self._options).parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
        table = spark.read.schema(frame.schema).parquet(path)
        self._paths[table] = path
        return table

    def store_grouped(
        self, frame: DataFrame, n_partitions: int, keys: Sequence[str]
    ) -> DataFrame:
        """Store a DataFrame partitioned and sorted by `keys`, so grouping by them needs no shuffle.

        Uses a checkpoint because Spark would lose the partitioning when reading back from Parquet.
        """
        # A checkpoint preserves its partitioning only with adaptive query execution disabled.
        with _override_conf(
            self._spark, {ADAPTIVE_SETTING: "false", SHUFFLE_CLEANUP_SETTING: "true"}
        ):
            table = checkpoint(
                frame.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
            )
        self._paths[table] = (
            table._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a table stored by this workspace. Does nothing for any other DataFrame."""
        if table in self._paths:
            fs, hadoop_path = _hadoop_path(self._spark, self._paths.pop(table))
            fs.delete(hadoop_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for table in list(self._paths):
            self.release(table)


def materialise(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Store a DataFrame without later cleanup, for when a job's lazy result depends on it."""
    return Workspace(frame.sparkSession, options).store(frame)


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists, on any file system that Spark can read."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder, and rename it to `path` if the block succeeds."""
    fs, target_path = _hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(f"{path} exists already and is never overwritten")
    _, staging_path = _hadoop_path(
        spark, f"{path.rstrip('/')}/../_staging-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path.toString()
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise OSError(f"could not publish {path}; is another job writing to it?")
    finally:
        fs.delete(staging_path, True)


def publish(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table atomically and return a DataFrame that reads from it."""
    spark = frame.sparkSession
    with staged(spark, path) as staging_path:
        frame.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def publish_if_absent(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at `path`, building and publishing it only if no earlier run has."""
    return spark.read.parquet(path) if exists(spark, path) else publish(build(), path)


def claim_folder(folder: str, source: DataFrame, settings: str) -> None:
    """Record a fingerprint of a restartable job's input and settings, or verify it on resume.

    A mismatch raises an error, since resuming would mix completed steps of two different jobs.
    """
    checksum = F.sum(F.xxhash64("*").cast("decimal(28, 0)"))
    fingerprint = source.agg(
        F.count("*").alias("n_rows"),
        checksum.alias("checksum"),
        F.lit(settings).alias("settings"),
    )
    spark = source.sparkSession
    path = f"{folder}/identity"
    if not exists(spark, path):
        publish(fingerprint, path)
    elif spark.read.parquet(path).first() != fingerprint.first():
        raise ValueError(f"{folder} holds a run on other rows or with other settings")
