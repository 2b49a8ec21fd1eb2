"""Each report job agrees with an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest

from netpulse import jobs
from netpulse.plans import duckdb_sql

from .compare import assert_same_rows
from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
def test_job_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, duckdb_sql.QUERIES[name])
