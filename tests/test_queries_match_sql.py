"""Check that every query with a DuckDB SQL equivalent returns the same rows as that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from panelwise.queries.catalogue import QUERIES
from tests.support import assert_same_rows, run_sql, side_by_side


def queries_with_sql():
    for name, query in QUERIES.items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def results(spark, request, small, awkward, empty):
    data_dirs = {"small": small, "awkward": awkward, "empty": empty}

    def run_query(query, sql, tables):
        return query(spark, data_dirs[tables]).toArrow()

    with side_by_side(request, test_query_matches_sql, run_query, at_once=4) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_sql(results, request, query, sql, tables):
    expected = run_sql(sql, request.getfixturevalue(tables))
    assert_same_rows(results[request.node.nodeid].result(), expected)
