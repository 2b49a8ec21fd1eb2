"""How far a feed's values moved from one landing week to the next.

The feed is read once and reduced to counts per column, week and value.  Text
is compared by the counts alone.  For numbers the largest distance between two
running shares is needed; values are laid out in ranges, each range is summed
on its own, and the ranges' totals are added up, so no task orders a whole
column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions import features as fx
from ..sources.storage import stored


def week_start(ts: Column | str) -> Column:
    """The Monday (UTC) of an instant's week."""
    day = fx.utc_date(ts)
    return F.date_sub(day, F.weekday(day))


def _value_counts(raw: DataFrame, columns: list[str]) -> DataFrame:
    """(week_start, column_name, number, text, n): how often each value landed.
    A value is a number or a text; NULL has neither."""
    cells = []
    for c in columns:
        numeric = isinstance(raw.schema[c].dataType, NumericType)
        number = F.col(c).cast("double") if numeric else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if numeric else F.col(c).cast("string")
        cells.append(F.struct(F.lit(c).alias("column_name"), number.alias("number"), text.alias("text")))
    rows = raw.select(week_start("file_time").alias("week_start"), F.explode(F.array(*cells)).alias("cell")).select("week_start", "cell.*")
    return rows.groupBy("week_start", "column_name", "number", "text").agg(F.count("*").alias("n"))


def _largest_gap(steps: DataFrame, gap: Column) -> DataFrame:
    """(column_name, week_start, drift) of the numbers: the largest ``gap``
    between the running shares of both weeks."""
    ranged = steps.repartitionByRange("column_name", "number").withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "value-ranges")
    group = ["column_name", "week_start"]
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
    parts = ranged.groupBy(*group, "part").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    parts = parts.select(*group, "part", before("now"), before("then"))
    upto = Window.partitionBy(*group, "part").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({c: F.sum(c).over(upto) for c in ("now", "then")}).join(parts, [*group, "part"])
    summed = summed.withColumns({c: F.col(c) + F.col(f"{c}_before") for c in ("now", "then")})
    return summed.groupBy(*group).agg(F.max(gap).alias("drift"))


def feed_drift(raw: DataFrame, leave_out: list[str]) -> DataFrame:
    """One row per column and landing week but the first, against the latest
    earlier week with rows: missing values in both, and how far the others
    moved, from 0 (same shares) to 1 (nothing in common).

    Numbers are compared by the largest difference between the shares of
    values up to any number, with NaN above all; text by half the sum of the
    differences of all shares.  The drift is NULL if either week has no values.
    """
    counts = stored(_value_counts(raw, [c for c in raw.columns if c not in leave_out]), "value-counts")
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    weeks = counts.groupBy("column_name", "week_start").agg(F.sum("n").alias("row_count"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("known"))
    # A row per column and week, which is all that these windows order.
    by_week = Window.partitionBy("column_name").orderBy("week_start")
    last = lambda c: F.lag(c).over(by_week).alias(f"previous_{c}")
    weeks = stored(weeks.select("*", last("row_count"), last("known"), F.lead("week_start").over(by_week).alias("next_week")), "weeks")

    # A week's values count for itself and for the comparison of the next one.
    placed = counts.where(known).join(weeks.select("column_name", "week_start", "next_week"), ["column_name", "week_start"])
    side = lambda week, now, then: F.struct(F.col(week).alias("week_start"), now.alias("now"), then.alias("then"))
    sides = F.explode(F.array(side("week_start", F.col("n"), F.lit(0).cast("long")), side("next_week", F.lit(0).cast("long"), F.col("n"))))
    steps = placed.select("column_name", "number", "text", sides.alias("side")).select("column_name", "number", "text", "side.*")
    steps = steps.groupBy("column_name", "week_start", "number", "text").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    both = weeks.where("known > 0 and previous_known > 0").select("column_name", "week_start", "known", "previous_known")
    steps = steps.join(both, ["column_name", "week_start"])
    gap = F.abs(F.col("now") / F.col("known") - F.col("then") / F.col("previous_known"))
    moved = steps.where("text is not null").groupBy("column_name", "week_start").agg((F.sum(gap) / 2).alias("drift"))
    moved = moved.unionByName(_largest_gap(steps.where("number is not null"), gap))

    missing = lambda known, rows: (F.col(rows) - F.col(known)) / F.col(rows) * 100
    return weeks.where("previous_row_count is not null").join(moved, ["column_name", "week_start"], "left").select(
        "column_name", "week_start", "row_count",
        missing("known", "row_count").alias("null_pct"), missing("previous_known", "previous_row_count").alias("previous_null_pct"),
        F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")).alias("drift"),  # sums of shares may end just above
    )
