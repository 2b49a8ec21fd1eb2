"""Churn probabilities: ranking on customers that the model did not see."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from netpulse import jobs
from netpulse.operators import churn_model as cm

from .conftest import data_dir


def ranking(pairs):
    """Chance that a churned customer has the higher score, ties half."""
    pairs, rank_sum, i = sorted(pairs), 0.0, 0
    churned = sum(y for _, y in pairs)
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        rank_sum += sum(y for _, y in pairs[i:j]) * (i + 1 + j) / 2
        i = j
    return (rank_sum - churned * (churned + 1) / 2) / (churned * (len(pairs) - churned))


def test_ranks_better_than_the_rule_score(spark, tmp_path):
    path = str(tmp_path / "model")
    rows = jobs.churn_scores(spark, data_dir("sf0.01"), path).collect()
    customers = jobs.Layers(spark, data_dir("sf0.01")).silver_customers()
    assert len(rows) == customers.count() == len({r.customer_id for r in rows})
    assert all(0 <= r.churn_probability <= 1 and not math.isnan(r.churn_probability) for r in rows)
    rule = ranking([(r.churn_risk_score or 0.0, bool(r.churn)) for r in rows])
    assert ranking([(r.churn_probability, bool(r.churn)) for r in rows]) > rule
    mean = sum(r.churn_probability for r in rows) / len(rows)
    assert abs(mean - sum(bool(r.churn) for r in rows) / len(rows)) < 0.02
    # The stored model scores customers it has never met, whatever is missing.
    empty = customers.limit(3).select(*[F.lit(None).cast(t).alias(c) if c != "customer_id" else F.col(c) for c, t in customers.dtypes])
    later = cm.probability(PipelineModel.load(path), cm.features(empty)).collect()
    assert len(later) == 3 and all(0 <= r.churn_probability <= 1 for r in later)


def test_no_customer_is_scored_by_a_model_that_saw_it(spark, tmp_path):
    """With an outcome that only each customer's own row tells, scores do not follow it."""
    base = jobs.Layers(spark, data_dir("sf0.01")).silver_customers().limit(600)
    odd = base.withColumns({"churn": F.xxhash64("customer_id", F.lit(7)) % 2 == 0, "gender": F.col("customer_id")})
    rows = cm.churn_scores(odd, str(tmp_path / "model")).collect()
    assert 0.35 < ranking([(r.churn_probability, bool(r.churn)) for r in rows]) < 0.65


def test_one_outcome_is_certain(spark, tmp_path):
    base = jobs.Layers(spark, data_dir("sf0.001")).silver_customers()
    for churn, expected in ((True, 1.0), (False, 0.0), (None, 0.0)):
        rows = cm.churn_scores(base.withColumn("churn", F.lit(churn).cast("boolean")), str(tmp_path / "model"))
        assert {r.churn_probability for r in rows.collect()} == {expected}
    assert cm.churn_scores(base.limit(0), str(tmp_path / "model")).count() == 0
