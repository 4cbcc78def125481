"""Tests for per-fold imputation on synthetic panels."""

import pytest

from panelwise.operators import donor_cells
from panelwise.operators.imputation import Imputer
from panelwise.operators.neighbours import NeighbourIndex
from panelwise.operators.splitting import filter_split, explode_fold_splits
from panelwise.plans.preparation import compute_fold_imputations
from panelwise.schema import KEY, MEASURES


@pytest.mark.parametrize(
    ("fold", "cell_rows", "n_layouts"),
    [("id % 10", 100, 1), ("id DIV 30", 1_000, 2)],
    ids=["neighbours in all folds", "neighbours in one fold"],
)
def test_folds_share_neighbour_index_and_impute_from_their_training_splits(
    spark, monkeypatch, fold, cell_rows, n_layouts
):
    *dense_cols, sparse_col = MEASURES
    exprs = (
        f"IF(id % 23 = {n} OR id = 40, NULL, id * 1D) AS {c}"
        for n, c in enumerate(dense_cols)
    )
    df = spark.range(300).selectExpr(
        f"id AS {KEY}",
        f"int({fold}) AS fold",
        *exprs,
        f"IF(id IN (1, 11), 2D, NULL) AS {sparse_col}",
    )
    splits = explode_fold_splits(df)
    per_fold_imputer = Imputer(filter_split(splits, "train"), MEASURES, by=["fold"])
    expected = per_fold_imputer.fill_cells(splits, ["fold", KEY, "side"]).collect()
    original_init = NeighbourIndex.__init__
    donor_counts = []

    def spy_init(index, donors, *args):
        donor_counts.append(donors.count())
        original_init(index, donors, *args)

    monkeypatch.setattr(NeighbourIndex, "__init__", spy_init)
    monkeypatch.setattr(donor_cells, "CELL_ROWS", cell_rows)
    assert sorted(compute_fold_imputations(df).collect()) == sorted(expected)
    assert donor_counts == [300] * n_layouts
