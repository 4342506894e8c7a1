"""Each query with a plain-SQL statement gives the same rows as DuckDB on the same tables."""

import pytest

from starmart.plans import from_landing as fl
from starmart.plans.duckdb_sql import statements
from tests.compare import same_rows

NAMES = sorted(statements())


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    ok, msg = same_rows(getattr(fl, name)(spark, small_dir), small_dir, statements()[name])
    assert ok, msg


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    ok, msg = same_rows(getattr(fl, name)(spark, odd_dir), odd_dir, statements()[name])
    assert ok, msg
