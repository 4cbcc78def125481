"""Write a stream to a table with exactly-once semantics.

Spark replays an uncommitted micro-batch with the same batch ID, and writes are idempotent per ID.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelwise.sources.parts import MergeSpec, PartTable
from panelwise.sources.storage import checkpoint, short_lived_checkpoints

# State grows with the number of messages and can exceed an executor's heap, so it is stored in
# RocksDB. With changelog checkpointing, each batch uploads only its state changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Tiered compaction: this many parts are merged into a snapshot, this many snapshots into a larger
# one, and so on. Each row is therefore rewritten only a few times over the life of a stream.
BATCHES_PER_SNAPSHOT = 100

# Starting a stream temporarily changes the session config, so streams must start one at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Writes a stream's new or updated rows to `folder/table`, checkpointing to `folder/progress`.

    `to_part` transforms a batch into the rows to store, `merge` combines rows across batches, and
    `present` transforms the stored table into the job's result. `audit` produces a batch's rows
    for `folder/audit`. Checkpoints created by these callbacks are deleted when the batch completes.
    """

    stream: DataFrame
    folder: str
    merge: MergeSpec | None = None
    to_part: Callable[[DataFrame, int], DataFrame] = lambda batch_df, batch_id: batch_df
    present: Callable[[DataFrame], DataFrame] = lambda table: table
    audit: Callable[[DataFrame, int], DataFrame] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, with a trigger such as `processingTime="1 minute"`."""
        with _start_lock, _state_store_conf(self.stream.sparkSession):
            return (
                self.stream.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/progress")
                .foreachBatch(self._store)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the result as of the last completed batch, or an empty result if there is none.

        Safe to call while the job is running.
        """
        if self._table.next_number():
            return self.present(self._table.read())
        empty_df = self.stream.sparkSession.createDataFrame([], self.stream.schema)
        return self.present(self.to_part(empty_df, 0))

    @property
    def _table(self) -> PartTable:
        return PartTable(self.stream.sparkSession, f"{self.folder}/table", self.merge)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.stream.sparkSession
        table = self._table
        if table.has(batch_id):
            # This replayed batch is already written, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_checkpoints(spark):
            if self.audit:
                batch_df = checkpoint(batch_df)
                PartTable(spark, f"{self.folder}/audit").add(
                    batch_id, self.audit(batch_df, batch_id)
                )
            table.add(batch_id, self.to_part(batch_df, batch_id))
        n_parts = 1
        while (batch_id + 1) % (n_parts * BATCHES_PER_SNAPSHOT) == 0:
            n_parts *= BATCHES_PER_SNAPSHOT
        if n_parts > 1:
            table.compact(first=batch_id + 1 - n_parts)


@contextmanager
def _state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Apply any `STATE_SETTINGS` not already set on the session, only while a query starts."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
