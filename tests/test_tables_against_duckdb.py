"""Stored silver and gold tables agree with the DuckDB statements of the
same tables, apart from the columns stamped at run time."""

from __future__ import annotations

import pytest

from netpulse import jobs
from netpulse.plans import duckdb_sql as q

from .compare import assert_same_rows
from .conftest import data_dir

RUN_COLUMNS = {"_ingestion_timestamp", "_batch_id", "_silver_timestamp", "_gold_timestamp"}

TABLES = {
    "clean_sessions": (q._with(q.SILVER_SESSIONS_CTE), "silver_sessions"),
    "clean_signal": (q._with(q.SILVER_SIGNAL_CTE), "silver_signal"),
    "clean_subscribers": (q._with(q.SILVER_CUSTOMERS_CTE), "silver_customers"),
    "network_kpis": (q.NET, "network_kpis_scored"),
    "signal_quality_kpis": (q.SIG, "signal_quality"),
    "customer_experience": (q.CX, "customer_experience"),
    "churn_cohorts": (q.COH, "churn_cohorts"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TABLES))
def test_stored_table_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    stored = getattr(jobs, name)(spark, folder)
    cols = [c for c in stored.columns if c not in RUN_COLUMNS]
    ctes, view = TABLES[name]
    sql = f"{ctes}\nSELECT {', '.join(cols)} FROM {view}"
    assert_same_rows(stored.select(*cols), folder, sql)
