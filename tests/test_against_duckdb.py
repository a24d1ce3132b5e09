"""Every job with a DuckDB statement of its result agrees with it row for row."""

import pytest

from serieslake import runs
from serieslake.duckdb_sql import ORACLE_SQL
from tests.frames import compare, duckdb_frame


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb_sf001(spark, sf001, name):
    compare(getattr(runs, name)(spark, sf001), duckdb_frame(sf001, ORACLE_SQL[name]))


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_duckdb_odd_rows(spark, odd, name):
    compare(getattr(runs, name)(spark, odd), duckdb_frame(odd, ORACLE_SQL[name]))
