"""Streaming queries that process all available data in a table and return the job's result."""

from pyspark.sql import DataFrame, SparkSession

from panelwise.schema import FEED_SCHEMA, SCORE_LOG_SCHEMA
from panelwise.sources.storage import new_scratch_path
from panelwise.sources.tables import read_stream, read_table, table_path
from panelwise.streaming import monitors, panels


def stream_clean_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicate and append labelled messages."""
    return panels.cleaned_messages(
        _read_feed(spark, folder), _new_output_path(spark)
    ).catch_up()


def stream_upsert_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each panel's latest cleaned version, applying corrections and late diagnoses."""
    return panels.current_panels(
        _read_feed(spark, folder), _new_output_path(spark)
    ).catch_up()


def stream_prepare_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Build model-ready features for each message, imputing missing values from the study."""
    study = read_table(spark, folder, "study_panels")
    return panels.prepared_messages(
        _read_feed(spark, folder), study, _new_output_path(spark)
    ).catch_up()


def stream_score_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Score each message with the saved study model."""
    study = read_table(spark, folder, "study_panels")
    return panels.scored_messages(
        _read_feed(spark, folder), study, _new_output_path(spark)
    ).catch_up()


def stream_daily_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values and missing labels per site and draw date, including late messages."""
    return monitors.daily_gaps(
        _read_feed(spark, folder), _new_output_path(spark)
    ).catch_up()


def stream_gender_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients by gender and class, using the latest version of each panel."""
    return monitors.patients_by_gender_and_class(
        _read_feed(spark, folder), _new_output_path(spark)
    ).catch_up()


def stream_class_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class histograms of the messages, reusing the study's bins for comparability."""
    study = read_table(spark, folder, "study_panels")
    return monitors.drift_histograms(
        _read_feed(spark, folder), study, _new_output_path(spark)
    ).catch_up()


def stream_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Update the messages' correlation matrix incrementally, without rereading earlier batches."""
    return monitors.running_correlations(
        _read_feed(spark, folder), _new_output_path(spark)
    ).catch_up()


def stream_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find each run's best decision threshold from the held-out scores logged so far."""
    scores = read_stream(spark, table_path(folder, "cv_scores"), SCORE_LOG_SCHEMA)
    return monitors.best_thresholds(scores, _new_output_path(spark)).catch_up()


def _read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, table_path(folder, "panel_feed"), FEED_SCHEMA)


def _new_output_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
