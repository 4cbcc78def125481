"""Test streaming jobs with incremental input, a mid-batch failure and a restart."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelwise.models.boosting import Settings
from panelwise.plans.scoring import Scorer
from panelwise.queries import streams_sql
from panelwise.schema import FEED_SCHEMA, SCORE_LOG_SCHEMA
from panelwise.sources.parts import PartTable
from panelwise.sources.tables import read_stream, read_table
from panelwise.streaming import job, monitors, panels
from tests.support import assert_same_rows, get_executed_plan, run_sql

FEED_JOBS = {
    panels.cleaned_messages: streams_sql.STREAM_CLEAN_PANELS,
    panels.current_panels: streams_sql.STREAM_UPSERT_PANELS,
    monitors.daily_gaps: streams_sql.STREAM_DAILY_GAPS,
    monitors.patients_by_gender_and_class: streams_sql.STREAM_GENDER_BY_CLASS,
    monitors.running_correlations: streams_sql.STREAM_CORRELATION,
}
STUDY_JOBS = {
    panels.prepared_messages: streams_sql.STREAM_PREPARE_PANELS,
    monitors.drift_histograms: streams_sql.STREAM_CLASS_HISTOGRAMS,
}


@pytest.fixture
def run_with_a_stop(spark, awkward, tmp_path, monkeypatch):
    """Run a job on three input files, failing once after the second batch is written."""
    monkeypatch.setattr(job, "BATCHES_PER_SNAPSHOT", 2)
    original_store = job.StreamJob._store

    def store_then_fail(self, batch, batch_id):
        original_store(self, batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the batch was committed")

    def run(make_job, table="panel_feed", schema=FEED_SCHEMA):
        rows = pq.read_table(Path(awkward) / f"{table}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def write_input_file(i: int):
            pq.write_table(
                rows.take(list(range(i, len(rows), 3))), input_dir / f"{i}.parquet"
            )

        def resume():
            source = read_stream(spark, str(input_dir), schema, files_per_batch=1)
            return make_job(source, str(tmp_path / "job")).catch_up()

        write_input_file(0)
        write_input_file(1)
        with monkeypatch.context() as patch:
            patch.setattr(job.StreamJob, "_store", store_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                resume()
        write_input_file(2)
        return resume()

    return run


@pytest.mark.parametrize("make_job", FEED_JOBS)
def test_feed_job_recovers_from_failure(run_with_a_stop, awkward, make_job):
    assert_same_rows(run_with_a_stop(make_job), run_sql(FEED_JOBS[make_job], awkward))


@pytest.mark.parametrize("make_job", STUDY_JOBS)
def test_study_job_reuses_original_study_after_restart(
    spark, run_with_a_stop, awkward, make_job
):
    study = read_table(spark, awkward, "study_panels")
    studies = iter([study, study.limit(3)])
    result = run_with_a_stop(
        lambda feed, job_dir: make_job(feed, next(studies), job_dir)
    )
    assert_same_rows(result, run_sql(STUDY_JOBS[make_job], awkward))


def test_threshold_job_recovers_from_failure(run_with_a_stop, awkward):
    result = run_with_a_stop(monitors.best_thresholds, "cv_scores", SCORE_LOG_SCHEMA)
    assert_same_rows(result, run_sql(streams_sql.STREAM_BEST_THRESHOLD, awkward))


def test_dropped_messages_are_counted_once(spark, run_with_a_stop, awkward, tmp_path):
    n_valid = run_with_a_stop(panels.cleaned_messages).count()
    n_messages = (
        read_table(spark, awkward, "panel_feed").select("message_id").distinct().count()
    )
    audit = PartTable(spark, str(tmp_path / "job" / "audit")).read()
    assert audit.groupBy().sum("n_removed").first()[0] == n_messages - n_valid


def test_stream_scores_match_initial_model_batch_scores(
    spark, run_with_a_stop, awkward, tmp_path
):
    studies = iter([read_table(spark, awkward, "study_panels"), None])
    scores = run_with_a_stop(
        lambda feed, job_dir: panels.scored_messages(
            feed, next(studies), job_dir, Settings(trees=3)
        )
    )
    messages = read_table(spark, awkward, "panel_feed").dropDuplicates(["message_id"])
    expected = Scorer(spark, str(tmp_path / "job" / "model")).score(
        messages, "message_id"
    )
    assert_same_rows(scores, expected.select(scores.columns))


def test_stream_restores_session_config(spark, awkward, tmp_path):
    feed = read_stream(spark, f"{awkward}/panel_feed.parquet", FEED_SCHEMA)
    panels.current_panels(feed, str(tmp_path)).catch_up()
    assert not any(spark.conf.get(name, None) for name in job.STATE_SETTINGS)


@pytest.mark.parametrize("make_job", [*FEED_JOBS, *STUDY_JOBS])
def test_empty_input_dir_matches_empty_feed(spark, awkward, empty, tmp_path, make_job):
    (tmp_path / "inbox").mkdir()
    feed = read_stream(spark, str(tmp_path / "inbox"), FEED_SCHEMA)
    study_args = (
        [read_table(spark, awkward, "study_panels")] if make_job in STUDY_JOBS else []
    )
    result = make_job(feed, *study_args, str(tmp_path / "job")).catch_up()
    assert_same_rows(result, run_sql((FEED_JOBS | STUDY_JOBS)[make_job], empty))


def test_micro_batch_does_not_read_previous_output(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(job, "BATCHES_PER_SNAPSHOT", 4)
    rows = pq.read_table(Path(awkward) / "panel_feed.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(21):
        pq.write_table(
            rows.take(list(range(i, len(rows), 21))), input_dir / f"{i}.parquet"
        )
    original_add, plans = PartTable.add, []

    def add_spy(table, batch_id, df):
        plans.append(get_executed_plan(df))
        original_add(table, batch_id, df)

    monkeypatch.setattr(PartTable, "add", add_spy)
    feed = read_stream(spark, str(input_dir), FEED_SCHEMA, files_per_batch=1)
    count_job = monitors.patients_by_gender_and_class(feed, str(tmp_path / "job"))
    query = count_job.start(availableNow=True)
    query.awaitTermination()
    assert len(plans) == 21 and not any("parquet" in plan for plan in plans)
    for batch in query.recentProgress:
        assert batch.stateOperators[0].numRowsUpdated <= batch.numInputRows
    assert_same_rows(
        count_job.result(), run_sql(streams_sql.STREAM_GENDER_BY_CLASS, awkward)
    )
    scanned_dirs = {Path(name).parent.name for name in count_job.result().inputFiles()}
    assert scanned_dirs == {
        "snapshot-000000015",
        "snapshot-000000019-from-16",
        "part-000000020",
    }


def test_micro_batch_cleans_up_rdd_checkpoints_and_drops_duplicates(
    spark, awkward, tmp_path
):
    rows = pq.read_table(Path(awkward) / "panel_feed.parquet")
    pq.write_table(
        rows.take([*range(len(rows)), *[0] * 500]), tmp_path / "storm.parquet"
    )
    feed = panels.thin_copies(
        read_stream(spark, str(tmp_path / "storm.parquet"), FEED_SCHEMA)
    )
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    cleaned = panels.cleaned_messages(feed, str(tmp_path / "job")).catch_up()
    assert set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
    assert_same_rows(cleaned, run_sql(streams_sql.STREAM_CLEAN_PANELS, awkward))


def test_bucketed_state_tracks_each_panel_separately(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(monitors, "STATE_BUCKETS", 3, raising=False)
    rows = pq.read_table(Path(awkward) / "panel_feed.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(2):
        pq.write_table(
            rows.take(list(range(i, len(rows), 2))), input_dir / f"{i}.parquet"
        )
    feed = read_stream(spark, str(input_dir), FEED_SCHEMA, files_per_batch=1)
    count_job = monitors.patients_by_gender_and_class(feed, str(tmp_path / "job"))
    query = count_job.start(availableNow=True)
    query.awaitTermination()
    assert [
        batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
    ] == [3, 3]
    assert_same_rows(
        count_job.result(), run_sql(streams_sql.STREAM_GENDER_BY_CLASS, awkward)
    )
