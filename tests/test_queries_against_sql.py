"""Compare columns, types and rows for every query that has a DuckDB reference implementation."""

import pytest

from seriesflow.queries import (
    diagnostics_sql,
    features_sql,
    issued_sql,
    jobs_sql,
    loading_sql,
    merging_sql,
    streams_sql,
    summaries_sql,
)
from seriesflow.queries.catalog import all_queries
from tests.support.compare import assert_table

QUERIES = all_queries()
SQL_MODULES = (
    loading_sql,
    features_sql,
    summaries_sql,
    merging_sql,
    issued_sql,
    diagnostics_sql,
    jobs_sql,
    streams_sql,
)
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    assert_table(QUERIES[name](spark, tables.path), tables.arrow(REFERENCE_SQL[name]))
