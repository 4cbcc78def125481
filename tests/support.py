"""Test helpers for comparing tables and computing brute-force reference values."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.made_up import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles may differ by ~1e-9."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(
            list(row.values()), list(expected_row.values())
        ), f"{row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted


@contextmanager
def side_by_side(
    request, test: Callable, work: Callable, at_once: int
) -> Iterator[dict[str, Future]]:
    """Run `work(**params)` concurrently for a test's selected cases and yield futures by node ID.

    Running one case at a time would leave most cores idle.
    """
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(at_once)
    try:
        yield {case.nodeid: pool.submit(work, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def column(df: DataFrame, name: str, order: str = "panel_id") -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def compute_auc(scores: pd.DataFrame) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    is_positive = scores.label == 1
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
