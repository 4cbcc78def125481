import inspect

import pytest

from panelwise.llm import queries

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_table_returns_empty_result(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []
