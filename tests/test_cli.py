import pandas as pd
import pytest

from panelwise.cli import main
from panelwise.schema import CSV_HEADERS
from tests.made_up import generate_learnable_tables

SMALL_PROTOCOL = [
    "--grid",
    '{"trees": [1, 2], "depth": [1]}',
    "--outer-folds=2",
    "--inner-folds=2",
]

pytestmark = pytest.mark.usefixtures("spark")


def test_study_runs_from_csv_files_and_is_idempotent(tmp_path, capsys):
    panels = pd.DataFrame(generate_learnable_tables()["study_panels"])[
        list(CSV_HEADERS)
    ]
    input_dir = tmp_path / "exports"
    output_dir = tmp_path / "study"
    input_dir.mkdir()
    renamed = panels.rename(columns=CSV_HEADERS)
    renamed[:200].to_csv(input_dir / "first.csv", index=False)
    renamed[200:].iloc[:, ::-1].to_csv(
        input_dir / "reordered.csv", index=False, lineterminator="\r\n"
    )

    main(["study", str(input_dir), str(output_dir), *SMALL_PROTOCOL])
    first_stdout = capsys.readouterr().out
    main(["study", str(input_dir), str(output_dir), *SMALL_PROTOCOL])
    assert "val_mcc" in first_stdout and capsys.readouterr().out == first_stdout

    status_counts = pd.read_parquet(output_dir / "load" / "lines").status.value_counts()
    audit = pd.read_parquet(output_dir / "label_audit").iloc[0]
    assert status_counts["ok"] + status_counts["bad_number"] == len(panels)
    assert (
        len(pd.read_parquet(output_dir / "prepared"))
        == status_counts["ok"] - audit.n_removed
    )
    assert len(pd.read_parquet(output_dir / "profile" / "correlations")) == 13 * 13
    assert (
        pd.read_parquet(output_dir / "evaluation" / "fold_report").val_mcc.mean() > 0.5
    )


def test_batch_commands_write_output_tables(learnable, tmp_path, capsys):
    study, screening = (
        f"{learnable}/{name}_panels.parquet" for name in ("study", "screening")
    )
    main(["explore", study])
    main(["clean", study, f"{tmp_path}/cleaned"])
    main(["prepare", study, f"{tmp_path}/prepared", "--logs"])
    main(["profile", f"{tmp_path}/prepared", f"{tmp_path}/profile"])
    main(["evaluate", study, f"{tmp_path}/runs", *SMALL_PROTOCOL])
    main(["train", study, f"{tmp_path}/model", "--settings", '{"trees": 2}'])
    main(["score", screening, f"{tmp_path}/model", f"{tmp_path}/scores"])
    main(["query", "unlabelled_audit", learnable, "--output", f"{tmp_path}/audit"])
    assert "whisker_high" in capsys.readouterr().out
    for table in (
        "cleaned",
        "profile/histograms",
        "runs/weighted/ranking",
        "scores",
        "audit",
    ):
        assert len(pd.read_parquet(tmp_path / table))


def test_validate_loads_tuned_settings_from_model_directory(learnable, tmp_path):
    main(
        [
            "tune",
            f"{learnable}/study_panels.parquet",
            f"{tmp_path}/model",
            *SMALL_PROTOCOL[:2],
        ]
    )
    main(
        [
            "validate",
            f"{learnable}/lab_panels.parquet",
            f"{tmp_path}/model",
            f"{tmp_path}/sites",
        ]
    )
    sites = pd.read_parquet(tmp_path / "sites")
    assert set(sites.threshold) == set(
        pd.read_parquet(tmp_path / "model" / "decision").threshold
    )
    search_results = pd.read_parquet(tmp_path / "model" / "search")
    assert set(sites.trees) == set(search_results[search_results.is_best].trees)


def test_feed_commands_write_output_tables(awkward, tmp_path):
    feed = f"{awkward}/panel_feed.parquet"
    main(
        [
            "merge",
            f"{awkward}/lab_panels.parquet",
            feed,
            f"{tmp_path}/store",
            "--compact",
        ]
    )
    main(["stream", "gaps", feed, f"{tmp_path}/gaps"])
    assert pd.read_parquet(tmp_path / "store" / "snapshot-000000001").panel_id.is_unique
    assert len(pd.read_parquet(tmp_path / "gaps" / "table" / "part-000000000"))
    with pytest.raises(SystemExit, match="--study"):
        main(["stream", "prepare", feed, f"{tmp_path}/prepared"])
