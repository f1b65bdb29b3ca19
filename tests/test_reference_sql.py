"""Each job that has an SQL statement of its result matches DuckDB running it."""

import pytest

from cardvault.jobs import JOBS
from cardvault.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_small_tables(spark, small_root, name):
    assert_same_rows(JOBS[name](spark, small_root), small_root, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, odd_root, name):
    assert_same_rows(JOBS[name](spark, odd_root), odd_root, reference_sql(name))
