"""Each query against its DuckDB statement over the smallest tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import diff_rows, duckdb_rows
from costpulse.plans import catalog
from costpulse.plans.duckdb_sql import oracle_queries

SQL = oracle_queries()
NAMES = sorted(n for n in SQL if hasattr(catalog, n))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb_sql(spark, small, name):
    df = getattr(catalog, name)(spark, small)
    cols, expected = duckdb_rows(small, SQL[name])
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []


@pytest.mark.parametrize("name", ["clean_master", "burn_metrics", "alert_log", "executive_summary",
                                  "kpi_cards", "watchlist_portfolio", "sort_project_date", "client_exposure"])
def test_odd_tables_match_duckdb_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    df = getattr(catalog, name)(spark, folder)
    cols, expected = duckdb_rows(folder, SQL[name])
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []
