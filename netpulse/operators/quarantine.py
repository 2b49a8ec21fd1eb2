"""Raw rows that cleaning drops, kept unchanged with the reason.

A row's reason is the first that holds: a missing value, a time that does not
parse, a value out of range, or another row kept for its key.  Equal rows are
counted once before keys are compared, so a row sent a million times costs one
row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import features as fx
from ..sources import feeds
from ..sources.storage import stored, write_table
from . import cleaning

MISSING, UNREADABLE, OUT_OF_RANGE, DUPLICATE = "missing value", "unreadable time", "out of range", "duplicate"


@dataclass
class FeedRules:
    """What cleaning requires of a feed: fields that must be given, the time
    text, limits, and the key of which one row stays."""

    required: list[str]
    limits: Column
    key: dict[str, Column]
    time: str | None = None
    #: Columns that decide which row of a key stays, before the raw ones.
    first_by: list[Column] | None = None


def rules(feed: str) -> FeedRules:
    """The rules of one of the three cleaned feeds."""
    if feed == feeds.SESSION_FEED:
        key = {"t": fx.parse_event_time("record_time"), "location": F.col("location"), "device": F.col("device_model")}
        limits = (F.col("latency_ms") > 0) & (F.col("download_speed_mbps") > 0)
        return FeedRules(["record_time", "location", "download_speed_mbps", "latency_ms"], limits, key, "record_time")
    if feed == feeds.SIGNAL_FEED:
        key = {"t": fx.parse_event_time("reading_time"), "locality": F.col("locality"), "strength": F.col("signal_strength_dbm")}
        limits = F.col("signal_strength_dbm").between(-140, -40) & (F.col("latency_ms") > 0) & (F.col("data_throughput_mbps") >= 0)
        return FeedRules(["reading_time", "locality", "signal_strength_dbm", "latency_ms", "data_throughput_mbps"], limits, key, "reading_time")
    # Customers are compared as they come out of cleaning.
    clean = F.struct(*cleaning.customer_columns())
    return FeedRules(["customer_id", "monthly_charges"], F.col("monthly_charges") > 0, {"id": F.trim("customer_id")}, None, [clean, F.col("source_file")])


def with_reasons(raw: DataFrame, rule: FeedRules) -> DataFrame:
    """The dropped rows of a feed, each as often as it landed, with ``reason``."""
    missing = F.lit(False)
    for c in rule.required:
        missing |= F.col(c).isNull()
    reason = F.when(missing, MISSING)
    if rule.time:
        reason = reason.when(fx.parse_event_time(rule.time).isNull(), UNREADABLE)
    reason = reason.when(~rule.limits, OUT_OF_RANGE)
    columns = raw.columns
    marked = raw.withColumn("reason", reason)
    dropped = marked.where("reason is not null")

    keys = {f"_{k}": v for k, v in rule.key.items()}
    usable = marked.where("reason is null")
    # Most rows are alone with their key and stay; only the others are compared
    # in full.  Stored, so that the planner knows whether they are few.
    repeated = usable.groupBy(*[v.alias(f"{k}_") for k, v in rule.key.items()]).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    same_key = F.lit(True)
    for k in rule.key:
        same_key &= F.col(f"_{k}").eqNullSafe(F.col(f"{k}_"))
    usable = usable.withColumns(keys).join(stored(repeated, "repeated-keys"), same_key, "left_semi")

    usable = usable.groupBy(*columns).agg(F.count("*").alias("copies"))
    order = F.struct(*(rule.first_by or []), *[F.col(c) for c in columns])
    usable = usable.withColumns(keys | {"_order": order})
    first = usable.groupBy(*[F.col(f"_{k}").alias(f"{k}_") for k in rule.key]).agg(F.min("_order").alias("_first"))
    kept = F.col("_order").eqNullSafe(F.col("_first")).cast("int")
    repeats = usable.join(first, same_key).withColumn("left_over", F.col("copies") - kept).where("left_over > 0")
    again = repeats.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("left_over"))))
    return dropped.select(*columns, "reason").unionAll(again.select(*columns, F.lit(DUPLICATE).alias("reason")))


def quarantine(raw_feeds: dict[str, DataFrame], path: str) -> DataFrame:
    """Store the dropped rows of each feed under ``path/<feed>``; rows per
    feed, landing file and reason."""
    counts = None
    for feed, raw in raw_feeds.items():
        write_table(with_reasons(raw, rules(feed)), f"{path}/{feed}")
        rows = raw.sparkSession.read.parquet(f"{path}/{feed}")
        part = rows.groupBy(F.lit(feed).alias("feed"), "source_file", "reason").agg(F.count("*").alias("rejected_rows"))
        counts = part if counts is None else counts.unionAll(part)
    return counts
