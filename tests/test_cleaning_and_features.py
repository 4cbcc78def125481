import logging
import math

import pytest

from panelwise.operators.cleaning import clean_labelled, clean_for_exploration
from panelwise.operators.features import add_ratios, take_logs
from panelwise.operators.scaling import UpperCaps, scale_features
from panelwise.plans.ingest import write_cleaned
from panelwise.plans.preparation import Options, prepare, write_prepared
from panelwise.sources.tables import read_table
from tests.support import assert_same_rows, column


@pytest.fixture
def raw(spark):
    rows = [
        (0, -1.0, "Male", 1),
        (1, 0.0, "Female", 2),
        (2, 110.0, "male", 1),
        (3, 110.5, None, 2),
        (4, math.nan, "Male ", 1),
        (5, 30.0, "Male", 3),
        (6, 30.0, "Male", None),
    ]
    return spark.createDataFrame(
        rows, "panel_id long, age double, gender string, selector int"
    )


@pytest.fixture
def bilirubin(spark):
    rows = [(n, value, 7.0, 0) for n, value in enumerate([1.0, 2.0, 3.0, 10.0, None])]
    return spark.createDataFrame(
        rows, "panel_id long, tb double, alb double, label int"
    )


def test_cleaning_keeps_boundary_values_and_nulls_invalid_values(raw):
    cleaned = clean_labelled(raw)
    assert column(cleaned, "age") == [None, 0, 110, None, None]
    assert column(cleaned, "gender") == [0, 1, None, None, None]
    assert column(cleaned, "label") == [0, 1, 0, 1, 0]


@pytest.mark.parametrize("job", [clean_labelled, prepare])
@pytest.mark.parametrize("name", ["age", "gender", "selector"])
def test_missing_required_column_raises(raw, job, name):
    with pytest.raises(ValueError, match=name):
        job(raw.drop(name))


def test_write_cleaned_logs_removed_row_count(spark, raw, tmp_path, caplog):
    caplog.set_level(logging.INFO, "panelwise")
    write_cleaned(raw, str(tmp_path / "cleaned"))
    assert "removed 2 unlabelled panels; 5 remain" in caplog.text
    assert_same_rows(spark.read.parquet(str(tmp_path / "cleaned")), clean_labelled(raw))


def test_clean_for_exploration_is_idempotent(spark, awkward):
    cleaned = clean_for_exploration(read_table(spark, awkward, "lab_panels"))
    assert_same_rows(clean_for_exploration(cleaned), cleaned)


def test_ratios_handle_zero_and_negative_denominators(spark):
    rows = [
        (0, 10.0, 0.0, 3.0, 3.0),
        (1, None, 5.0, 2.0, 3.0),
        (2, 6.0, 3.0, 0.0, 1e-6),
    ]
    schema = "panel_id long, sgot double, sgpt double, tp double, alb double"
    ratios = add_ratios(spark.createDataFrame(rows, schema))
    assert column(ratios, "de_ritis_ratio") == pytest.approx([5e6, None, 2.0])
    assert column(ratios, "ag_ratio_calculated") == pytest.approx(
        [1.5e6, -3.000003, None]
    )


def test_stages_skip_missing_columns_with_warning(bilirubin, caplog):
    assert add_ratios(bilirubin).columns == bilirubin.columns
    assert column(take_logs(bilirubin), "tb")[0] == pytest.approx(math.log(2))
    assert set(UpperCaps.fit(bilirubin).caps) == {"tb", "alb"}
    for step in ("de_ritis_ratio", "the log transform", "clipping"):
        assert f"{step} skips the absent column sgot" in caplog.text


def test_clipping_interpolates_cap_and_preserves_nulls(bilirubin):
    caps = UpperCaps.fit(bilirubin, ["tb"])
    assert column(caps.transform(bilirubin), "tb") == pytest.approx(
        [1, 2, 3, 9.895, None]
    )
    assert caps.count_clipped(bilirubin) == {"tb": 1}


def test_scaling_uses_interpolated_quartiles_and_zeroes_constant_columns(bilirubin):
    scaled = scale_features(bilirubin)
    assert column(scaled, "tb") == pytest.approx([-0.5, -1 / 6, 1 / 6, 2.5, None])
    assert column(scaled, "alb") == [0] * 5


def test_scaling_is_skipped_without_label_column(bilirubin, caplog):
    unlabelled = bilirubin.drop("label")
    assert scale_features(unlabelled) is unlabelled
    assert [record.levelname for record in caplog.records] == ["ERROR"]


def test_preparation_logs_stages_and_handles_missing_measure_column(
    spark, tiny, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "panelwise")
    study = read_table(spark, tiny, "study_panels").drop("sgpt")
    prepared = write_prepared(study, str(tmp_path / "prepared"), Options(clip=True))
    assert "de_ritis_ratio" not in prepared.columns
    assert prepared.dropna().count() == clean_labelled(study).count()
    for message in (
        "8 numeric and 1 categorical",
        "capping tb at",
        "unlabelled panels",
    ):
        assert message in caplog.text
