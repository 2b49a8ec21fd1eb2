"""Deliveries of update batches and the revenue bridge against a plain replay."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from netpulse import jobs
from netpulse.sources import feeds

from .conftest import data_dir


def tables(spark, scale):
    layers = jobs.Layers(spark, data_dir(scale))
    return layers.silver_customers(), layers.raw(feeds.UPDATES_FEED)


def batches(updates):
    """Rows per batch number, and the numbers of those that repeat a customer."""
    rows = {}
    for u in updates.collect():
        rows.setdefault(u.batch_no, []).append(u)
    return rows, {n for n, b in rows.items() if max(Counter(u.customer_id for u in b).values()) > 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_batch_applies_once(spark, scale):
    base, updates = tables(spark, scale)
    rows, bad = batches(updates)
    known, applied, want = {r.customer_id for r in base.select("customer_id").collect()}, set(), []
    for run_no, received in enumerate((lambda n: n <= 15, lambda n: n >= 11, lambda n: True), 1):
        for n in sorted(filter(received, rows)):
            ids = {u.customer_id for u in rows[n]}
            status = "rejected" if n in bad else "skipped" if n in applied else "applied"
            new = len(ids - known) if status == "applied" else 0
            changed = len(ids) - new if status == "applied" else 0
            if status == "applied":
                known |= ids
                applied.add(n)
            want.append((run_no, n, status, changed, new, len(known)))
    got = jobs.apply_new_subscriber_batches(spark, data_dir(scale))
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revenue_bridge(spark, scale):
    base, updates = tables(spark, scale)
    rows, bad = batches(updates)
    state = {r.customer_id: (Decimal(repr(r.monthly_charges or 0)), r.churn is True) for r in base.collect()}
    earns = lambda s: Decimal(0) if s is None or s[1] else s[0]
    cents = lambda x: float(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP))
    want = []
    for n in sorted(set(rows) - bad):
        opening, moved = sum(map(earns, state.values())), Counter()
        for u in rows[n]:
            old, new = state.get(u.customer_id), (Decimal(repr(u.monthly_charges or 0)), u.churn is True)
            change = earns(new) - earns(old)
            kind = "new" if old is None else "churned" if new[1] and not old[1] else "back" if old[1] and not new[1] else "up" if change > 0 else "down"
            moved[kind] += change
            state[u.customer_id] = new
        closing, active = sum(map(earns, state.values())), sum(not s[1] for s in state.values())
        want.append((n, cents(opening), *(cents(moved[k]) for k in ("new", "back", "up", "down", "churned")), cents(closing), active, cents(closing / active) if active else None))
    assert sorted(map(tuple, jobs.revenue_bridge(spark, data_dir(scale)).collect())) == want
