"""Streaming aggregations that monitor data quality, distributions and decision thresholds."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from panelwise.functions.metrics import CONFUSION_COLUMNS
from panelwise.operators.cleaning import clean_all, clean_labelled
from panelwise.operators.profiling import (
    bin_counts,
    full_matrix,
    pair_correlations,
    value_ranges,
)
from panelwise.operators.quality import missing_counts
from panelwise.operators.thresholds import (
    BUCKET_BOUNDARIES,
    select_best_threshold,
    compute_confusion_curves,
    with_score_bucket,
)
from panelwise.schema import INPUTS, KEY, MEASURES
from panelwise.sources.parts import MergeSpec, latest_per_key
from panelwise.sources.storage import publish_if_absent
from panelwise.streaming.job import StreamJob
from panelwise.streaming.panels import deduplicate_messages

# Panels are hashed into this many state rows, which limits the number of Python calls per batch.
# This value must not change between starting a job and resuming it.
STATE_BUCKETS = 1 << 15

_N_GROUPS = 9
_CHANGE = pd.Index(["grp", "n"])


def daily_gaps(feed: DataFrame, folder: str) -> StreamJob:
    """Count messages, missing diagnoses and missing values per site and draw date."""
    draw_day = F.to_date("drawn_at").alias("draw_day")
    counts = missing_counts(deduplicate_messages(feed), "site_id", draw_day)
    message_counts = counts.withColumnRenamed("n_panels", "n_messages")
    return _build_upsert_job(message_counts, folder, ["site_id", "draw_day"])


def drift_histograms(feed: DataFrame, study: DataFrame, folder: str) -> StreamJob:
    """Count labelled messages in the study's bins, which are frozen when the job first starts."""

    def compute_study_bounds() -> DataFrame:
        min_max = [
            F.struct(*(agg_func(name).alias(name) for name in MEASURES))
            for agg_func in (F.min, F.max)
        ]
        return (
            clean_labelled(study)
            .agg(F.array(*min_max).alias("ends"))
            .select(F.inline("ends"))
        )

    bounds = publish_if_absent(
        feed.sparkSession, f"{folder}/extremes", compute_study_bounds
    )
    counts = bin_counts(
        clean_labelled(deduplicate_messages(feed)), value_ranges(bounds, MEASURES)
    )
    return _build_upsert_job(counts, folder, ["column_name", "bin", "label"])


def running_correlations(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain the correlation matrix of labelled messages, using running pairwise moments."""
    columns = [*INPUTS, "label"]
    correlations = pair_correlations(
        clean_labelled(deduplicate_messages(feed)), columns
    )
    return _build_upsert_job(
        correlations,
        folder,
        ["a", "b"],
        present=lambda table: full_matrix(table, columns),
    )


def best_thresholds(scores: DataFrame, folder: str) -> StreamJob:
    """Maintain each run's best threshold and its metrics over the pooled validation scores.

    A run's score histogram is a single state row, so a batch retunes only the runs it updates.
    """
    bucket_counts_sql = ", ".join(
        f"struct({bucket} AS slot, count_if(slot = {bucket} AND label = 1) AS n_pos, "
        f"count_if(slot = {bucket} AND label = 0) AS n_neg)"
        for bucket in range(len(BUCKET_BOUNDARIES) + 1)
    )
    validation_scores = with_score_bucket(scores.where(F.col("side") == "val"))
    histograms = validation_scores.groupBy("run_id").agg(
        F.expr(f"array({bucket_counts_sql})").alias("tally")
    )

    def tune_thresholds(batch_df: DataFrame) -> DataFrame:
        curves = compute_confusion_curves(
            batch_df.select("run_id", F.inline("tally")), ["run_id"]
        )
        best = select_best_threshold(curves, ["run_id"])
        return best.select("run_id", "threshold", *CONFUSION_COLUMNS, "accuracy", "mcc")

    return _build_upsert_job(histograms, folder, ["run_id"], derive=tune_thresholds)


def patients_by_gender_and_class(feed: DataFrame, folder: str) -> StreamJob:
    """Count panels by the gender and label of their latest version.

    Each panel's latest version and group are kept in keyed state, so a batch reads only the
    buckets containing its panels. Each batch stores count deltas: -1 for a panel's previous
    group and +1 for its new group.
    """
    # Encode (gender, label) as a single integer, using 2 for a null in either column.
    group_id = F.expr("3 * nvl(gender, 2) + nvl(label, 2)")
    sent_micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), "sent_at"
    )
    bucket = F.when(F.col(KEY).isNull(), -1).otherwise(
        F.pmod(F.xxhash64(KEY), STATE_BUCKETS)
    )
    fields = {
        "bucket": bucket,
        KEY: KEY,
        "sent": sent_micros,
        "id": "message_id",
        "grp": group_id,
    }
    versions = clean_all(feed).select(
        *(
            F.coalesce(value, F.lit(-(2**63))).alias(name)
            for name, value in fields.items()
        )
    )
    count_deltas = versions.groupBy("bucket").applyInPandasWithState(
        _update_panel_state,
        "grp long, n long",
        "versions binary",
        "update",
        "NoTimeout",
    )
    decode_exprs = [
        "int(nullif(grp DIV 3, 2)) AS gender",
        "int(nullif(grp % 3, 2)) AS label",
    ]
    key = ["gender", "label"]
    sum_deltas = MergeSpec(
        key, lambda deltas: deltas.groupBy(key).agg(F.sum("n").alias("n"))
    )
    return StreamJob(
        count_deltas.selectExpr(*decode_exprs, "n"),
        folder,
        merge=sum_deltas,
        to_part=lambda batch_df, batch_id: sum_deltas(batch_df),
        present=lambda counts: counts.where(F.col("n") > 0),
    )


def _update_panel_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state with each panel's latest version, and yield the count deltas."""
    # State columns: panel key, sent timestamp, message ID and group ID.
    previous = latest = np.frombuffer(
        state.get[0] if state.exists else b"", "<i8"
    ).reshape(-1, 4)
    for chunk in chunks:
        versions = np.concatenate([latest, chunk.to_numpy("<i8")[:, 1:]])
        versions = versions[np.lexsort(versions.T[::-1])]
        latest = versions[np.append(versions[1:, 0] != versions[:-1, 0], True)]
    state.update((latest.tobytes(),))
    new_counts, old_counts = (
        np.bincount(rows[:, -1], minlength=_N_GROUPS) for rows in (latest, previous)
    )
    if len(changed_groups := np.flatnonzero(new_counts - old_counts)):
        yield pd.DataFrame(
            np.column_stack(
                [changed_groups, (new_counts - old_counts)[changed_groups]]
            ),
            columns=_CHANGE,
        )


def _build_upsert_job(
    aggregate: DataFrame,
    folder: str,
    key: list[str],
    derive: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    present: Callable[[DataFrame], DataFrame] = lambda table: table,
) -> StreamJob:
    """Build a job that upserts a streaming aggregate's updates, keeping the latest row per key."""
    return StreamJob(
        aggregate,
        folder,
        merge=latest_per_key(key, ["batch"]),
        to_part=lambda batch_df, batch_id: derive(batch_df).withColumn(
            "batch", F.lit(batch_id)
        ),
        present=lambda table: present(table.drop("batch")),
    )
