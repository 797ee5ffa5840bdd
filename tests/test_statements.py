"""Tests that a query's SQL is loaded from the package that defines the query."""

from __future__ import annotations

from tillroll.analytics.business import revenue_per_store
from tillroll.statements import load_query_sql


def test_load_query_sql_returns_none_for_query_outside_a_package():
    def query():
        pass

    query.__module__ = "script"
    assert load_query_sql(query) is None
    assert "SELECT" in load_query_sql(revenue_per_store)
