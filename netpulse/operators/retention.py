"""Which customers leave, and what the others will be worth.

``critical_cohorts`` searches all combinations of customer traits for groups
that churn, and ``future_value`` values customers by the months that they are
likely to stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..numeric import as_decimal, count_true, decimal_round
from ..sources.storage import stored

TRAITS = (
    "gender", "senior_citizen", "partner", "dependents", "tenure_segment", "phone_service", "internet_service", "online_security",
    "tech_support", "streaming_tv", "streaming_movies", "contract_type", "paperless_billing", "payment_method", "revenue_segment",
)
MOST_CONDITIONS = 3
#: Least size of a cohort, least churn rate, and what every condition must add
#: to the rate, in percent.
LEAST_SHARE, LEAST_CHURN, LEAST_GAIN = 1, 50, 3


def _combined(profiles: DataFrame) -> DataFrame:
    """(cohort, n, churned, micros): every cohort of up to ``MOST_CONDITIONS``
    conditions, all customers (no condition) included."""
    measures = ["n", "churned", "micros"]
    level = profiles.select(*measures, "conditions", F.lit(-1).alias("last"), F.array().cast("array<string>").alias("cohort"))
    levels = [level]
    for _ in range(MOST_CONDITIONS):
        # Conditions stand in one order, so each combination is formed once.
        further = F.slice("conditions", F.col("last") + 2, F.size("conditions"))
        level = level.select(*measures, "conditions", "last", "cohort", F.posexplode(further).alias("step", "condition")).select(
            *measures, "conditions", (F.col("last") + 1 + F.col("step")).alias("last"), F.concat("cohort", F.array("condition")).alias("cohort")
        )
        levels.append(level)
    every = reduce(DataFrame.unionAll, [x.select("cohort", *measures) for x in levels])
    return every.groupBy("cohort").agg(*[F.sum(m).alias(m) for m in measures])


def critical_cohorts(customers: DataFrame) -> DataFrame:
    """Cohorts in which at least half of the customers churn, of up to three
    conditions (a trait with a value) that each raise the churn rate.

    Customers of equal traits are counted first, and a condition that holds for
    too few customers is left out before conditions are combined, since every
    combination with it is as small.
    """
    conditions = F.array_compact(F.array(*[F.concat(F.lit(f"{t}="), F.col(t).cast("string")) for t in sorted(TRAITS)]))
    # Charges are summed as whole millionths, which is exact.
    micros = F.coalesce((as_decimal("monthly_charges") * 1_000_000).cast("long"), F.lit(0))
    profiles = customers.select(conditions.alias("conditions"), "churn", micros.alias("micros")).groupBy("conditions").agg(
        F.count("*").alias("n"), count_true("churn").alias("churned"), F.sum("micros").alias("micros")
    )
    profiles = stored(profiles, "customer-profiles")
    total = profiles.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") * 100 >= total * LEAST_SHARE
    # At most 100 / LEAST_SHARE values of each trait are that frequent.
    frequent = profiles.select("n", F.explode("conditions").alias("c")).groupBy("c").agg(F.sum("n").alias("n")).where(large).collect()
    frequent = F.array(*[F.lit(r.c) for r in frequent]).cast("array<string>")
    cohorts = stored(_combined(profiles.withColumn("conditions", F.array_intersect("conditions", frequent))).where(large), "churn-cohorts")

    critical = cohorts.where((F.size("cohort") > 0) & (F.col("churned") * 100 >= F.col("n") * LEAST_CHURN))
    without_one = F.transform("cohort", lambda dropped: F.filter("cohort", lambda c: c != dropped))
    wider = cohorts.select(F.col("cohort").alias("rest"), F.col("n").alias("m"), F.col("churned").alias("left"))
    n, churned, m, left = (F.col(c).cast("decimal(15,0)") for c in ("n", "churned", "m", "left"))
    gains = (churned * m - left * n) * 100 >= n * m * LEAST_GAIN
    kept = critical.withColumn("rest", F.explode(without_one)).join(wider, "rest").groupBy("cohort", "n", "churned", "micros").agg(F.bool_and(gains).alias("gains"))
    rate = lambda whole: whole * F.col("churned").cast("decimal(10,0)") / F.col("n").cast("decimal(10,0)")
    return kept.where("gains").select(
        F.array_join("cohort", " & ").alias("cohort"), F.col("n").alias("customers"), "churned",
        decimal_round(rate(F.lit(100).cast("decimal(3,0)"))).alias("churn_rate_pct"),
        decimal_round(rate((F.col("micros") / 1_000_000).cast("decimal(18,6)"))).alias("revenue_at_risk"),
    )


def _stay(rates: Column, tenure: Column, months: int, discount_rate: float) -> Column:
    """(stay, months, value): chance to stay all ``months`` more, expected months
    and expected discounted months."""
    start = F.struct(F.lit(1.0).alias("stay"), F.lit(0.0).alias("months"), F.lit(0.0).alias("value"))

    def month(so_far: Column, k: Column) -> Column:
        stay = so_far["stay"] * (1 - F.coalesce(F.try_element_at(rates, tenure + k), F.lit(0.0)))
        discounted = stay / F.pow(F.lit(1 + discount_rate), k / 12)
        return F.struct(stay.alias("stay"), (so_far["months"] + stay).alias("months"), (so_far["value"] + discounted).alias("value"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(months)), start, month)


def future_value(customers: DataFrame, months: int = 24, discount_rate: float = 0.10) -> DataFrame:
    """Expected further months and discounted charges of every customer.

    A life table per contract type gives the share of customers that leave in
    each month of tenure.  It has one row per contract type and month, however
    many customers there are.
    """
    by_tenure = customers.where("tenure_months is not null").groupBy("contract_type", "tenure_months").agg(
        F.count("*").alias("n"), count_true("churn").alias("left")
    )
    reached = F.sum("n").over(Window.partitionBy("contract_type").orderBy(F.desc("tenure_months")))
    rated = by_tenure.select("contract_type", "tenure_months", (F.col("left") / reached).alias("rate"))
    table = rated.groupBy("contract_type").agg(F.collect_list(F.struct("tenure_months", "rate")).alias("rows"))
    table = table.select(F.col("contract_type").alias("_contract"), F.explode("rows.tenure_months").alias("_tenure"), F.map_from_entries("rows").alias("rates"))
    ahead = table.select("_contract", "_tenure", _stay(F.col("rates"), F.col("_tenure"), months, discount_rate).alias("ahead"))
    same = F.col("contract_type").eqNullSafe(F.col("_contract")) & (F.col("tenure_months") == F.col("_tenure"))
    gone = F.col("churn").eqNullSafe(True)
    worth = F.when(gone, 0.0).otherwise(F.col("monthly_charges") * F.col("ahead.value"))
    return customers.join(ahead, same, "left").select(
        "customer_id", "churn", "clv", F.when(gone, 0.0).otherwise(F.col("ahead.months")).alias("expected_months"),
        worth.alias("future_value"), (F.col("clv") + worth).alias("total_value"),
    )
