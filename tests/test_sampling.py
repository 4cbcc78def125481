import math
import re
from functools import partial

import numpy as np
import pandas as pd
import pytest

from panelwise.operators import donor_cells, lookup, neighbours
from panelwise.operators.balancing import ClassSizes, oversample, synthetic_rows
from panelwise.operators.splitting import (
    with_holdout_side,
    with_ordered_fold,
    with_stratified_fold,
)
from panelwise.queries import features_sql, sampling, sampling_sql
from panelwise.queries.inputs import read_labelled_panels
from panelwise.schema import FEATURES, INPUTS
from tests.support import assert_same_rows, column, get_executed_plan, run_sql


def create_cohort(spark, n_neg: int, n_pos: int):
    return spark.range(n_neg + n_pos).selectExpr(
        "id AS panel_id", f"int(id >= {n_neg}) AS label", "double(id * id % 97) AS tb"
    )


def assert_balanced_folds(df: pd.DataFrame, fold_col: str, n_folds: int):
    sizes = pd.crosstab(df[fold_col], df.label).reindex(range(n_folds), fill_value=0)
    assert np.ptp(sizes.sum(axis=1)) <= 1
    assert (sizes.max() - sizes.min() <= 1).all()


def assert_interpolated(synthetic: pd.DataFrame, real: pd.DataFrame, features):
    by_id = real.set_index("panel_id")[list(features)].astype(float)
    base, neighbour = (
        by_id.loc[synthetic[col]].to_numpy() for col in ("base_id", "neighbour_id")
    )
    expected = base + synthetic.share.to_numpy()[:, None] * (neighbour - base)
    assert np.allclose(
        synthetic[list(features)].astype(float), expected, equal_nan=True
    )
    assert sorted(synthetic.synthetic_no) == list(
        range(np.ptp(real.label.value_counts()))
    )
    assert set(synthetic.label) == {1}


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
def test_holdout_and_folds_have_exact_sizes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    n_rows = read_labelled_panels(spark, data_dir).count()
    splits = sampling.holdout_split(spark, data_dir).toPandas()
    folds = sampling.stratified_folds(spark, data_dir).toPandas()
    assert splits.panel_id.nunique() == len(splits) == len(folds) == n_rows
    assert (splits.side == "val").sum() == math.ceil(n_rows / 4)
    assert_balanced_folds(folds, "fold", 10)


def test_holdout_and_folds_are_randomised(spark, tiny):
    is_val = (
        sampling.holdout_split(spark, tiny).orderBy("panel_id").toPandas().side == "val"
    )
    folds = (
        sampling.stratified_folds(spark, tiny)
        .orderBy("label", "panel_id")
        .toPandas()
        .fold
    )
    assert (
        0.15 < (is_val & is_val.shift(-1, fill_value=False)).sum() / is_val.sum() < 0.35
    )
    assert 0.05 < (folds.diff() == 0).mean() < 0.15


def test_holdout_size_is_unaffected_by_floating_point_error(spark):
    assert (
        with_holdout_side(create_cohort(spark, 70, 30), share=0.07)
        .where("side = 'val'")
        .count()
        == 7
    )


@pytest.mark.parametrize(
    "draw",
    [with_holdout_side, with_stratified_fold, partial(synthetic_rows, features=["tb"])],
)
def test_sampling_depends_on_seed_but_not_row_order(spark, draw):
    df = create_cohort(spark, 349, 147)
    baseline = draw(df, seed=42).toArrow()
    assert_same_rows(
        draw(df.repartition(7).sortWithinPartitions("tb"), seed=42), baseline
    )
    with pytest.raises(AssertionError):
        assert_same_rows(draw(df, seed=43), baseline)


def test_ordered_fold_sizes_follow_round_robin_allocation(spark):
    assert column(with_ordered_fold(create_cohort(spark, 4, 4)), "fold") == [
        0,
        0,
        1,
        2,
        0,
        1,
        1,
        2,
    ]


def test_nested_plan_holds_each_panel_out_once_and_assigns_inner_folds_in_order(
    spark, awkward
):
    plan = sampling.nested_fold_plan(spark, awkward).toPandas()
    val_df = plan[plan.side == "val"]
    assert val_df.panel_id.is_unique and len(plan) == 10 * len(val_df)
    assert val_df.inner_fold.isna().all()
    assert_balanced_folds(val_df, "outer_fold", 10)
    for _, train_df in plan[plan.side == "train"].groupby("outer_fold"):
        train_df = train_df.sort_values(["label", "panel_id"])
        expected = sorted(
            zip(train_df.label, np.arange(len(train_df)) % 3, strict=True)
        )
        assert list(zip(train_df.label, train_df.inner_fold, strict=True)) == expected


@pytest.mark.parametrize(
    ("n_neg", "n_pos", "weight", "n_synthetic"),
    [
        (349, 147, 2.37415, 202),
        (5, 0, 1, 0),
        (0, 5, 0, 0),
        (9, 1, 9, 0),
        (2, 9, 2 / 9, 7),
    ],
)
def test_class_sizes_determine_weight_and_oversampling(
    spark, n_neg, n_pos, weight, n_synthetic
):
    df = create_cohort(spark, n_neg, n_pos)
    assert ClassSizes.of(df).positive_weight == pytest.approx(weight)
    balanced = oversample(df, ["tb"]).toPandas()
    assert balanced.is_synthetic.sum() == n_synthetic
    assert balanced.panel_id.is_unique and len(balanced) == n_neg + n_pos + n_synthetic
    assert not n_synthetic or balanced.label.mean() == 0.5


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_smote_interpolates_between_exact_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    synthetic = sampling.smote_oversample(spark, data_dir)
    assert not synthetic.where("isnan(ag_ratio)").count()
    synthetic = synthetic.toPandas()
    prepared = run_sql(features_sql.PREPARE_FEATURES, data_dir).to_pandas()
    assert_interpolated(synthetic, prepared, FEATURES)
    pairs = run_sql(sampling_sql.MINORITY_NEIGHBOURS, data_dir).to_pandas()
    ranks = synthetic.merge(pairs.rename(columns={"panel_id": "base_id"})).place
    assert len(ranks) == len(synthetic)
    if len(synthetic) >= 500:
        assert ranks.value_counts(normalize=True).between(0.12, 0.28).all()
        assert 0.44 < synthetic.share.mean() < 0.56


@pytest.mark.parametrize("tables", ["small", "learnable"])
def test_approximate_smote_uses_near_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    complete = read_labelled_panels(spark, data_dir).toPandas().dropna(subset=INPUTS)
    synthetic = sampling.approx_smote_oversample(spark, data_dir).toPandas()
    assert_interpolated(synthetic, complete, INPUTS)
    assert (synthetic.base_id != synthetic.neighbour_id).all()
    minority = complete[complete.label == 1].set_index("panel_id")[list(INPUTS)]
    ranks = []
    for row in synthetic.head(200).itertuples():
        squared_distances = ((minority - minority.loc[row.base_id]) ** 2).sum(axis=1)
        ranks.append((squared_distances < squared_distances[row.neighbour_id]).sum())
    assert np.mean(np.array(ranks) <= 25) >= 0.95


@pytest.mark.parametrize(("n_pos", "side"), [(60, "Left"), (2, "Right")])
def test_sample_neighbour_join_broadcasts_smaller_side(spark, monkeypatch, n_pos, side):
    df = create_cohort(spark, 140, n_pos)
    synthetic = synthetic_rows(df, ["tb"])
    assert re.findall(
        r"BroadcastHashJoin \[base_no.*Build(\w+)", get_executed_plan(synthetic)
    ) == [side]
    monkeypatch.setattr(lookup, "BROADCAST_NUMBERS", 0)
    assert_same_rows(synthetic, synthetic_rows(df, ["tb"]))


def test_candidate_neighbours_are_shuffled_without_feature_arrays(spark, monkeypatch):
    schemas = []

    def meet_spy(probes, donors, func, schema):
        schemas.extend([probes.schema, schema])
        return donor_cells.meet(probes, donors, func, schema)

    monkeypatch.setattr(neighbours, "meet", meet_spy)
    df = create_cohort(spark, 50, 20)
    assert_interpolated(synthetic_rows(df, ["tb"]).toPandas(), df.toPandas(), ["tb"])
    assert schemas and not any("array" in schema.simpleString() for schema in schemas)


def test_smote_keeps_per_row_features_for_duplicate_keys_and_skips_null_keys(spark):
    minority = [
        (None, 3.0, 1.0),
        (1, 0.0, 1.0),
        (1, 50.0, 2.0),
        (2, 4.0, None),
        (3, 47.0, 3.0),
    ]
    rows = [(*row, 1) for row in minority] + [(n, 9.0, 9.0, 0) for n in range(10, 30)]
    df = spark.createDataFrame(rows, "panel_id long, tb double, db double, label int")
    synthetic = sorted(synthetic_rows(df, ["tb", "db"], k=3).collect())
    assert [row[:3] for row in synthetic] == [
        (3, 2, 1),
        (4, 3, 1),
        (8, 3, 1),
        (14, 2, 3),
    ]
    assert [round(row.tb, 3) for row in synthetic] == [0.737, 47.729, 47.132, 34.055]
    assert [row.db is None for row in synthetic] == [True, False, False, True]
