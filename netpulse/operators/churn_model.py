"""Churn probabilities learned from the clean customer features.

Customers are dealt into folds by their id, and each fold is scored by a model
trained on the others, so no score has seen its own customer's outcome.  A
model trained on all customers is stored for scoring new ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
TRAITS = [
    "gender", "senior_citizen", "partner", "dependents", "phone_service", "internet_service", "online_security", "tech_support",
    "streaming_tv", "streaming_movies", "contract_type", "paperless_billing", "payment_method", "revenue_segment",
]
#: Widths of the steps in which the model sees the measures.
MEASURES = {"tenure_months": 6, "monthly_charges": 10, "churn_risk_score": 10}
#: Highest step of a measure; all above counts as that.
MOST_STEPS = 40


def _step(name: str, width: int) -> Column:
    """A measure in steps; NULL and NaN are a step of their own."""
    value = F.col(name).cast("double")
    return F.when(value.isNull() | F.isnan(value), "missing").otherwise(F.least(F.floor(value / width), F.lit(MOST_STEPS)).cast("string"))


def features(customers: DataFrame) -> DataFrame:
    """Customers with their traits and measures as text columns ``f_*`` and
    the outcome ``label``."""
    traits = {f"f_{c}": F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in TRAITS}
    steps = {f"f_{c}": _step(c, width) for c, width in MEASURES.items()}
    both = {"f_contract_and_service": F.concat_ws("/", traits["f_contract_type"], traits["f_internet_service"])}
    return customers.withColumns(traits | steps | both | {"label": F.coalesce(F.col("churn"), F.lit(False)).cast("double")})


def train(rows: DataFrame) -> PipelineModel:
    """A model over rows of ``features``; unseen values count as none."""
    names = [c for c in rows.columns if c.startswith("f_")]
    index = StringIndexer(inputCols=names, outputCols=[f"i_{c}" for c in names], handleInvalid="keep")
    encode = OneHotEncoder(inputCols=index.getOutputCols(), outputCols=[f"v_{c}" for c in names], handleInvalid="keep")
    gather = VectorAssembler(inputCols=encode.getOutputCols(), outputCol="features")
    return Pipeline(stages=[index, encode, gather, LogisticRegression(regParam=0.002, maxIter=40)]).fit(rows)


def probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``churn_probability``."""
    return model.transform(rows).withColumn("churn_probability", vector_to_array("probability")[1])


def churn_scores(customers: DataFrame, model_path: str, folds: int = FOLDS) -> DataFrame:
    """(customer_id, churn, churn_risk_score, churn_probability) of every
    customer; the model over all of them is stored at ``model_path``.

    If all outcomes agree, that outcome is certain, and no model is stored.
    """
    columns = ["customer_id", "churn", "churn_risk_score"]
    rows = features(customers).withColumn("fold", F.pmod(F.xxhash64("customer_id"), F.lit(folds))).persist()
    outcomes = rows.select("label").distinct().collect()
    if len(outcomes) < 2:
        return customers.select(*columns, F.coalesce(F.col("churn"), F.lit(False)).cast("double").alias("churn_probability"))
    train(rows).write().overwrite().save(model_path)
    scored = None
    for fold in range(folds):
        mine, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        if mine.isEmpty():
            continue
        # A fold with all customers has nobody else to learn from.
        part = mine.withColumn("churn_probability", F.lit(0.5)) if others.isEmpty() else probability(train(others), mine)
        part = part.select(*columns, "churn_probability")
        scored = part if scored is None else scored.unionAll(part)
    return scored
