"""Published dashboards equal their reports, order included."""

from __future__ import annotations

from netpulse import jobs
from netpulse.sources.storage import new_run_dir

from .conftest import data_dir


def test_published_results(spark):
    root = new_run_dir(spark, "dashboards")
    rows = jobs.dashboard_refresh(spark, data_dir("sf0.001"), root).collect()
    assert len(rows) == 21 == len({r.dashboard for r in rows})
    for r in rows:
        report = [repr(tuple(x)) for x in getattr(jobs, r.dashboard)(spark, data_dir("sf0.001")).collect()]
        published = [repr(tuple(x)) for x in jobs.published_dashboard(spark, root, r.dashboard).collect()]
        assert published == report and r.row_count == len(report), r.dashboard
    # Stored gold decides, whatever has landed since.
    assert jobs.dashboard_refresh(spark, data_dir("odd"), root).collect() == rows
