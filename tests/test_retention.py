"""Churn cohorts and future values against plain loops over the customers."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from netpulse import jobs
from netpulse.operators import retention

from .conftest import data_dir


def text(value):
    return str(value).lower() if isinstance(value, bool) else str(value)


def test_cohorts_are_those_of_a_full_search(spark):
    customers = jobs.Layers(spark, data_dir("sf0.01")).silver_customers().collect()
    counts = defaultdict(lambda: [0, 0, Fraction(0)])
    for c in customers:
        conditions = [f"{t}={text(c[t])}" for t in sorted(retention.TRAITS) if c[t] is not None]
        for size in range(4):
            for cohort in combinations(conditions, size):
                group = counts[cohort]
                group[0] += 1
                group[1] += bool(c.churn)
                group[2] += Fraction(str(c.monthly_charges or 0))
    want = {}
    for cohort, (n, churned, charges) in counts.items():
        rate = Fraction(churned, n)
        rest = [counts[tuple(x for x in cohort if x != c)] for c in cohort]
        if cohort and n * 100 >= len(customers) and rate >= Fraction(1, 2) and all(rate - Fraction(r[1], r[0]) >= Fraction(3, 100) for r in rest):
            want[" & ".join(cohort)] = (n, churned, float(rate * 100), float(charges * rate))
    rows = jobs.churn_cohort_search(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        assert (r.customers, r.churned, r.churn_rate_pct, r.revenue_at_risk) == pytest.approx(want[r.cohort], abs=0.0051)


def test_future_values_follow_the_life_table(spark):
    customers = [r.asDict() for r in jobs.Layers(spark, data_dir("odd")).silver_customers().collect()]
    schema = "customer_id string, contract_type string, tenure_months int, churn boolean, monthly_charges double, clv double"
    names = [f.split()[0] for f in schema.split(", ")]
    rows = [tuple(c[n] for n in names) for c in customers]
    rows += [("a", None, 3, False, 10.0, 30.0), ("b", None, 5, True, 10.0, 50.0), ("c", None, None, False, 10.0, 1.0), ("d", None, 5, None, None, None)]
    got = {r.customer_id: r for r in retention.future_value(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows)
    known = [r for r in rows if r[2] is not None]
    for name, contract, tenure, churn, charge, clv in rows:
        months = value = 0.0
        stay = 1.0
        for k in range(1, 25):
            if tenure is not None:
                reached = [r for r in known if r[1] == contract and r[2] >= tenure + k]
                left = sum(bool(r[3]) and r[2] == tenure + k for r in reached)
                stay *= 1 - (left / len(reached) if reached else 0)
            months, value = months + stay, value + stay / 1.1 ** (k / 12)
        worth = 0.0 if churn else None if tenure is None or charge is None else charge * value
        r = got[name]
        assert r.expected_months == (0.0 if churn else None if tenure is None else pytest.approx(months))
        assert r.future_value == (worth if worth is None else pytest.approx(worth))
        assert r.total_value == (None if worth is None or clv is None else pytest.approx(clv + worth))
