"""Small dashboards share the cores while they are published."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier

from netpulse import jobs
from netpulse.plans.refresh import RefreshPaths


def test_dashboards_are_published_side_by_side(spark, tmp_path, monkeypatch):
    for name in ("gold_network_kpis", "gold_signal_quality", "gold_customer_experience", "gold_churn_analysis"):
        folder = Path(RefreshPaths(str(tmp_path)).table("gold", name))
        folder.mkdir(parents=True)
        (folder / "_SUCCESS").touch()
    both = Barrier(2, timeout=60)

    def met_first(spark, root):
        both.wait()
        return spark.range(2)

    def met_second(spark, root):
        both.wait()
        return spark.range(3)

    monkeypatch.setattr(jobs, "DASHBOARDS", {("page", "table"): [met_first, met_second]})
    rows = jobs.dashboard_refresh(spark, str(tmp_path), str(tmp_path)).collect()
    assert [(r.dashboard, r.row_count) for r in rows] == [("met_first", 2), ("met_second", 3)]
