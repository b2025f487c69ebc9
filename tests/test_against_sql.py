"""Each query with reference SQL gives the same rows as that SQL run by DuckDB."""

import os

import pytest

from stationwise.plans import on_tables
from stationwise.plans.oracle import oracle_queries
from tests.compare import assert_same
from tests.conftest import data_dir

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sf001, name):
    df = getattr(on_tables, name)(spark, sf001)
    assert_same(df, SQL[name], sf001)


# The small copy of the tables with NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql_on_odd_rows(spark, name):
    d = os.path.join(data_dir(), "odd")
    assert_same(getattr(on_tables, name)(spark, d), SQL[name], d)
