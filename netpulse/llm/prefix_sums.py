"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one bucket holds on average.
BUCKET_ROWS = 20_000


def running_total(rows: DataFrame, groups: list[str], bucket: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one.

    Rows are ordered by ``bucket``, then ``order``.  Each (group, bucket) is
    summed on its own and shifted by the total of the buckets before it, so a
    group that holds a third of all rows is spread over many tasks; only one
    row per bucket is ordered within the whole group.
    """
    rows = rows.withColumns({"_bucket": bucket, "_value": value.cast("long")})
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum")).withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = F.lit(True)
    totals = totals.select(*[F.col(k).alias(f"{k}_") for k in keys], "_before")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{k}_"))
    joined = summed.join(totals, same).withColumn(name, F.col("_before") + F.col("_within"))
    return joined.drop("_bucket", "_value", "_within", "_before", *[f"{k}_" for k in keys])
