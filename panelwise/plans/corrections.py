"""A persistent table of cleaned panels that supports upserting new and corrected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.cleaning import clean_all
from panelwise.schema import INPUTS, KEY
from panelwise.sources.parts import PartTable, latest_per_key

# Panel versions are ordered by send time, then by order of first arrival.
VERSION_COLUMNS = ("sent_at", "message_id")
CONTENT_COLUMNS = ("site_id", *INPUTS, "label")


class PanelStore:
    """Stores the latest version of each panel. A message replaces the whole row, including nulls.

    Upserts are idempotent and order-independent, so a feed can be replayed or merged in batches
    in any order, and an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartTable(
            spark, folder, latest_per_key([KEY], VERSION_COLUMNS, was_stored="bool_or")
        )

    def create(self, panels: DataFrame) -> None:
        """Clean and store raw panels, versioned before any message. No-op if the store exists."""
        null_version_columns = {
            "sent_at": F.lit(None).cast("timestamp_ntz"),
            "message_id": F.lit(None).cast("long"),
        }
        if self.table.next_number() == 0:
            self.table.add(
                0,
                _to_store_schema(
                    panels.withColumns(null_version_columns), was_stored=True
                ),
            )

    def upsert(self, messages: DataFrame) -> None:
        """Upsert raw messages without reading or rewriting existing rows."""
        changes = self.table.merge(_to_store_schema(messages, was_stored=False))
        self.table.add(self.table.next_number(), changes)

    def read(self) -> DataFrame:
        """Return the latest version of each panel with its `message_id` and merge `action`."""
        action = (
            F.when(F.isnull("message_id"), "kept")
            .when(F.col("was_stored"), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            KEY, action.alias("action"), "message_id", *CONTENT_COLUMNS
        )


def _to_store_schema(raw: DataFrame, was_stored: bool) -> DataFrame:
    return clean_all(raw).select(
        KEY, *VERSION_COLUMNS, *CONTENT_COLUMNS, F.lit(was_stored).alias("was_stored")
    )
