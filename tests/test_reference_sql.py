"""Every job with a reference statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows
from tidewater.plans import  rides, search
from tidewater.plans.reference_sql import REFERENCE_SQL


def test_sql_form_of_revenue(spark, sf001):
    got = rides.taxi_revenue_per_minute_sql(spark, sf001).collect()
    assert not diff(got, duckdb_rows(sf001, REFERENCE_SQL["taxi_revenue_per_minute"]))
