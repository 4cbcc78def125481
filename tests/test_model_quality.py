"""Check the columns, rows and model quality of each model query, using its real settings on the sample study.

Queries that fit 30 or more models take about 40 minutes in total and require `--slow`.
"""

import math
from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from panelwise.queries import modelling, streams
from tests.support import compute_auc, side_by_side

SETTINGS_COLUMNS = "trees depth rate row_share feature_share"
CONFUSION_COLUMNS = "true_pos false_pos false_neg true_neg"
METRIC_COLUMNS = "val_accuracy val_mcc train_mcc train_auc"
FOLD_REPORT_COLUMNS = (
    f"fold {SETTINGS_COLUMNS} inner_auc threshold {CONFUSION_COLUMNS} {METRIC_COLUMNS}"
)
VARIANT_COLUMNS = f"variant fold val_auc threshold {CONFUSION_COLUMNS} val_mcc"

EXPECTATIONS: dict[Callable, tuple[str, Callable]] = {}
SLOW_QUERIES: set[Callable] = set()


def expect(query: Callable, columns: str, slow: bool = False):
    def register(check: Callable) -> Callable:
        EXPECTATIONS[query] = columns, check
        if slow:
            SLOW_QUERIES.add(query)
        return check

    return register


def assert_counts_match_labels(rows: pd.DataFrame, panels: pd.DataFrame) -> None:
    assert (rows.true_pos + rows.false_neg).sum() == (panels.selector == 2).sum()
    assert (rows.true_neg + rows.false_pos).sum() == (panels.selector == 1).sum()


@expect(modelling.out_of_fold_scores, "panel_id fold label score")
def out_of_fold(rows, data):
    assert (
        sorted(rows.panel_id) == sorted(data.study.panel_id)
        and 0.74 <= compute_auc(rows) <= 0.88
    )


@expect(modelling.feature_importances, "fold feature importance")
def importances(rows, data):
    assert len(rows) == 120 and np.allclose(rows.groupby("fold").importance.sum(), 1)


@expect(modelling.fit_boosted_trees, "panel_id label score")
def routine_fit(rows, data):
    assert len(rows) == len(data.labelled_routine) and 0.78 <= compute_auc(rows) <= 0.97
    assert 0.45 <= rows.groupby("label").score.mean().mean() <= 0.55


@expect(modelling.holdout_evaluate, "panel_id label score prediction accuracy")
def holdout(rows, data):
    assert len(rows) == math.ceil(len(data.study) / 4)
    assert 0.66 <= compute_auc(rows) <= 0.92 and rows.accuracy.min() >= 0.6


@expect(modelling.boosting_loss_curve, "n_trees train_loss val_loss n_train n_val")
def losses(rows, data):
    initial_loss, *_, final_loss = rows.sort_values("n_trees").train_loss
    assert (
        len(rows) == 100
        and final_loss < min(initial_loss, 0.6)
        and 0.35 <= rows.val_loss.min() <= 0.67
    )


@expect(modelling.score_routine_panels, "panel_id site_id label score prediction")
def routine_scores(rows, data):
    assert (
        len(rows) == len(data.routine)
        and 0.75 <= compute_auc(rows.dropna(subset="label")) <= 0.88
    )


@expect(modelling.score_screening_panels, "panel_id n_filled score prediction")
def screening_scores(rows, data):
    panels = data.screening.merge(rows, validate="one_to_one")
    is_high_tb = panels.tb.between(3, math.inf, "neither")
    is_low_tb = panels.tb.between(0, 1)
    assert len(panels) == len(data.screening)
    assert panels.score[is_high_tb].mean() <= panels.score[is_low_tb].mean() - 0.3


@expect(streams.stream_score_panels, "message_id panel_id label score prediction")
def streamed_scores(rows, data):
    assert len(rows) == data.feed.message_id.nunique()
    assert 0.74 <= compute_auc(rows.dropna(subset="label")) <= 0.88


@expect(modelling.compare_preparations, VARIANT_COLUMNS, slow=True)
@expect(modelling.compare_balancing, VARIANT_COLUMNS, slow=True)
def variants(rows, data):
    for _, fold_metrics in rows.groupby("variant"):
        assert_counts_match_labels(fold_metrics, data.study)
        assert (
            0.74 <= fold_metrics.val_auc.mean() <= 0.88
            and 0.3 <= fold_metrics.val_mcc.mean() <= 0.65
        )


@pytest.fixture(scope="module")
def data(small) -> SimpleNamespace:
    table_names = "study_panels", "lab_panels", "screening_panels", "panel_feed"
    study, routine, screening, feed = (
        pd.read_parquet(f"{small}/{name}.parquet") for name in table_names
    )
    return SimpleNamespace(
        study=study[study.selector.isin([1, 2])],
        labelled_routine=routine[routine.selector.isin([1, 2])],
        routine=routine,
        screening=screening,
        feed=feed,
    )


@pytest.fixture(scope="module")
def results(spark, request, small):
    def run_query(query) -> pd.DataFrame | None:
        if query not in SLOW_QUERIES or request.config.getoption("--slow", False):
            return query(spark, small).toPandas()
        return None

    with side_by_side(
        request, test_query_meets_its_expectations, run_query, at_once=5
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", EXPECTATIONS)
def test_query_meets_its_expectations(results, request, data, query):
    rows, (expected_columns, check) = (
        results[request.node.nodeid].result(),
        EXPECTATIONS[query],
    )
    if rows is None:
        pytest.skip("needs --slow")
    assert list(rows.columns) == expected_columns.split()
    check(rows, data)
