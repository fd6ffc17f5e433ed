"""Every query with a SQL statement gives the same rows as DuckDB over the same tables."""

import pytest

from provena.plans.registry import QUERIES
from tests.oracle import assert_same

WITH_SQL = sorted(name for name, (_, sql) in QUERIES.items() if sql)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_scale_tables(spark, sf001, name):
    fn, sql = QUERIES[name]
    assert_same(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_odd_rows(spark, odd, name):
    fn, sql = QUERIES[name]
    assert_same(fn(spark, odd), sql, odd)
