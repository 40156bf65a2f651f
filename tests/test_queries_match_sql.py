"""Tests that each query with a reference SQL statement matches DuckDB's result for it."""

import importlib

import pytest

from barflow.plans.catalog import named_queries
from tests.compare import assert_same_rows, run_sql


def get_sql_statement(query) -> str | None:
    module = f"{query.__module__}_sql"
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_sql_statement(query)
}


@pytest.mark.parametrize("tables", ["data_dir", "market_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, tables):
    expected = run_sql(
        get_sql_statement(QUERIES_WITH_SQL[name]), request.getfixturevalue(tables)
    )
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)
