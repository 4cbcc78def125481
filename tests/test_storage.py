import csv
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from panelwise.operators import lookup
from panelwise.plans.corrections import PanelStore
from panelwise.plans.ingest import load_files
from panelwise.queries.cleaning_sql import MERGE_PANEL_CORRECTIONS
from panelwise.queries.files_sql import LOAD_PANEL_FILES
from panelwise.sources.exports import Dialect, read_lines
from panelwise.sources.storage import (
    Workspace,
    claim_folder,
    exists,
    publish,
    get_shared_folder,
)
from panelwise.sources.tables import read_table
from tests.made_up import CSV_FILES
from tests.support import assert_same_rows, get_executed_plan, run_sql


def fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a stub of a Spark session on a cluster. The URIs used with it are placeholders."""
    context = SimpleNamespace(master="yarn", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=settings)


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for file_id, lines in enumerate(CSV_FILES):
        (export_dir / f"{file_id}.csv").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(export_dir)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs://cluster/shared"})
    assert (
        get_shared_folder(session)
        == session.sparkContext.folder
        == "hdfs://cluster/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))


def test_publish_is_atomic_and_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id"), path
        )
    assert not (tmp_path / "table").exists()
    assert publish(spark.range(9), path).count() == 9
    with pytest.raises(FileExistsError):
        publish(spark.range(3), path)
    assert spark.read.parquet(path).count() == 9


def test_resuming_folder_requires_same_rows_and_settings(spark, tmp_path):
    claim_folder(str(tmp_path), spark.range(9), "seed 1")
    claim_folder(str(tmp_path), spark.range(9).repartition(5), "seed 1")
    for df, settings in [(spark.range(1, 10), "seed 1"), (spark.range(9), "seed 2")]:
        with pytest.raises(ValueError, match="other"):
            claim_folder(str(tmp_path), df, settings)


@pytest.mark.parametrize("split_bytes", ["128m", "23"])
def test_line_numbers_are_independent_of_input_splits(spark, exports, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        lines = read_lines(spark, exports).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (file_id, line_no, line.lstrip("\ufeff") if line_no == 1 else line)
        for file_id, file in enumerate(CSV_FILES)
        for line_no, line in enumerate(file, start=1)
    ]
    assert lines == [(line_id, *line) for line_id, line in enumerate(expected)]


def test_load_files_is_idempotent(spark, exports, awkward, tmp_path):
    load_files(spark, exports, str(tmp_path / "loaded"))
    loaded = load_files(spark, exports, str(tmp_path / "loaded"))
    expected = run_sql(f"SELECT * EXCLUDE (line_id) FROM ({LOAD_PANEL_FILES})", awkward)
    assert_same_rows(loaded.select(expected.column_names), expected)
    assert ("extra_fields", "1,2,3,4,5,6") in loaded.select("status", "line").collect()


@pytest.mark.parametrize("split_bytes", ["128m", "40"])
def test_quoted_fields_preserve_commas_quotes_and_line_breaks(
    spark, tmp_path, split_bytes
):
    notes = ['a,"b"\\', "one\r\n\n,two\n", '"\n"\n"', " é\r", "NA", '""' * 60]
    (tmp_path / "in").mkdir()
    for name, line_ending, quoting, step in [
        ("a", "\r\n", csv.QUOTE_ALL, 1),
        ("b", "\n", 0, -1),
    ]:
        rows = [["Age", "Gender", "Selector", "GGT (U/l)", "Note.1"]]
        rows += [[age, "Male", 1, age / 2, note] for age, note in enumerate(notes)]
        with (tmp_path / "in" / name).open("w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=line_ending, quoting=quoting)
            writer.writerows(row[::step] for row in rows)
    dialect = Dialect(quoted=True, measures=["GGT (U/l)"], texts=["Note.1"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        load_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), dialect)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    loaded = spark.read.parquet(str(tmp_path / "out" / "lines")).orderBy("line_id")
    expected = [
        ("ok", n, n / 2, None if note == "NA" else note) for n, note in enumerate(notes)
    ]
    assert (
        loaded.select("status", "age", "`GGT (U/l)`", "`Note.1`").collect()
        == expected * 2
    )


def test_workspace_deletes_only_its_own_tables(spark, tmp_path):
    external_df = publish(spark.range(3), str(tmp_path / "other"))
    with Workspace(spark) as workspace:
        workspace_file = workspace.store(external_df).inputFiles()[0]
        workspace.release(external_df)
        assert exists(spark, workspace_file)
    assert not exists(spark, workspace_file) and external_df.count() == 3


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_files(spark, str(tmp_path / "absent"), str(tmp_path / "loaded"))


def test_upsert_is_incremental_idempotent_and_recovers_from_failure(
    spark, awkward, tmp_path
):
    panels, feed = (
        read_table(spark, awkward, name) for name in ("lab_panels", "panel_feed")
    )
    after_cutoff = "sent_at > '2025-11-15'"
    store = PanelStore(spark, str(tmp_path))
    store.create(panels)
    with pytest.raises(PySparkException):
        store.upsert(feed.filter("IF(message_id > 0, true, raise_error('stop'))"))
    assert store.read().filter("action = 'kept'").count() == panels.count()
    store.create(panels)
    store.upsert(feed.filter(after_cutoff))
    store.table.compact()
    store.upsert(feed.filter(f"NOT {after_cutoff}"))
    store.upsert(feed.filter(f"NOT {after_cutoff}"))
    assert_same_rows(store.read(), run_sql(MERGE_PANEL_CORRECTIONS, awkward))


def test_rows_without_corrections_are_not_shuffled(
    spark, awkward, tmp_path, monkeypatch
):
    store = PanelStore(spark, str(tmp_path))
    store.create(read_table(spark, awkward, "lab_panels"))
    store.upsert(read_table(spark, awkward, "panel_feed"))
    base_plan, _, _ = get_executed_plan(store.read()).partition("FileScan")
    assert (
        "LeftAnti" in base_plan
        and "Exchange" not in base_plan
        and "Sort" not in base_plan
    )
    monkeypatch.setattr(lookup, "BROADCAST_NUMBERS", 0)
    assert_same_rows(store.read(), run_sql(MERGE_PANEL_CORRECTIONS, awkward))
