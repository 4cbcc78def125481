"""Streaming jobs that build panel tables from the feed of panel messages."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.models.boosting import DEFAULT_HYPERPARAMETERS, Settings
from panelwise.operators.cleaning import clean_all, clean_labelled
from panelwise.operators.quality import label_audit
from panelwise.plans.corrections import CONTENT_COLUMNS, VERSION_COLUMNS
from panelwise.plans.preparation import build_scoring_imputer, prepare_for_scoring
from panelwise.plans.scoring import Scorer, save_study_model
from panelwise.schema import FEATURES, INPUTS, KEY
from panelwise.sources.parts import latest_per_key
from panelwise.sources.storage import checkpoint, exists, publish_if_absent
from panelwise.streaming.job import StreamJob

log = logging.getLogger(__name__)


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`, with no watermark because redeliveries can be arbitrarily late."""
    return feed.dropDuplicates(["message_id"])


def thin_copies(feed: DataFrame) -> DataFrame:
    """Deduplicate messages within each Arrow batch, before any shuffle.

    Streaming `dropDuplicates` has no map-side step, so a burst of duplicates would skew one task.
    Use this upstream of a job whose producers send such bursts; it costs a pass through Python.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["message_id"].to_numpy(), return_index=True)[1]
            )

    return feed.mapInArrow(deduplicate_batches, feed.schema)


def cleaned_messages(feed: DataFrame, folder: str) -> StreamJob:
    """Clean and append labelled messages, recording per-batch drop counts in `folder/audit`."""

    def audit_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        counts = checkpoint(label_audit(batch_df).withColumn("batch", F.lit(batch_id)))
        log.info(
            "batch %d: dropped %d unlabelled messages",
            batch_id,
            counts.first().n_removed,
        )
        return counts

    def clean_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return clean_labelled(batch_df).select("message_id", KEY, *CONTENT_COLUMNS)

    return StreamJob(
        deduplicate_messages(feed), folder, to_part=clean_batch, audit=audit_batch
    )


def current_panels(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest cleaned version and the version count of each panel."""
    merge_latest = latest_per_key([KEY], VERSION_COLUMNS, n_versions="sum")
    versions = clean_all(deduplicate_messages(feed)).select(
        KEY, *VERSION_COLUMNS, F.lit(1).alias("n_versions"), *CONTENT_COLUMNS
    )
    return StreamJob(
        versions,
        folder,
        merge=merge_latest,
        to_part=lambda batch_df, batch_id: merge_latest(batch_df),
        present=lambda table: table.drop("sent_at"),
    )


def prepared_messages(feed: DataFrame, study: DataFrame, folder: str) -> StreamJob:
    """Append each message's features. Imputation donors are frozen when the job first starts."""
    donors = publish_if_absent(
        feed.sparkSession,
        f"{folder}/donors",
        lambda: clean_labelled(study).select(KEY, *INPUTS),
    )
    imputer = build_scoring_imputer(donors, lasting=True)

    def prepare_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        prepared = prepare_for_scoring(checkpoint(batch_df), imputer, "message_id")
        return prepared.select("message_id", KEY, *FEATURES)

    messages = deduplicate_messages(feed.select("message_id", KEY, *INPUTS))
    return StreamJob(messages, folder, to_part=prepare_batch)


def scored_messages(
    feed: DataFrame,
    study: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_HYPERPARAMETERS,
) -> StreamJob:
    """Score and append each message using the model at `folder/model`, training it if missing."""
    spark = feed.sparkSession
    model_folder = f"{folder}/model"
    if not exists(spark, model_folder):
        save_study_model(study, model_folder, settings)
    scorer = Scorer(spark, model_folder, lasting=True)

    def score_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        scored = scorer.score(checkpoint(batch_df), "message_id")
        return scored.select("message_id", KEY, "label", "score", "prediction")

    messages = deduplicate_messages(feed.select("message_id", KEY, *INPUTS, "selector"))
    return StreamJob(messages, folder, to_part=score_batch)
