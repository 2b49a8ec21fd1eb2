"""Structured Streaming jobs for session events: bronze append, silver
cleaning and hourly event-time KPIs.

Every hop reads a stream and appends to a Parquet table with its own
checkpoint, so a stop and restart resumes from the last committed
micro-batch: the file sink commits each batch once, and the checkpoint
records which input was read.

The hourly KPIs keep each event's first delivery in Spark's state store, since
redeliveries can come days later with another event time, which no watermark
would cover.  What a micro-batch changes there is added to a table of events by
hour, from which a window is computed when no later arrival can count in it.
The cost of a micro-batch so follows its own events and the windows that it
closes, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from ..functions import features as fx
from ..numeric import count_true, mean_r, pct_r
from ..sources.schemas import SESSION_EVENTS
from ..sources.part_tables import PartTables
from ..sources.storage import write_table

BRONZE_TRIGGER = "10 seconds"
SILVER_TRIGGER = "30 seconds"
MAX_LATENESS_MICROS = 2 * 3600 * 1_000_000
HOUR_SECONDS = 3600
#: State that grows with the number of events belongs on disk.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SILVER_EVENTS = StructType(
    list(SESSION_EVENTS.fields)
    + [
        StructField("signal_category", StringType(), True),
        StructField("performance_tier", StringType(), True),
        StructField("_silver_timestamp", TimestampType(), True),
    ]
)
HOURLY_KPIS = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("location", StringType(), True),
        StructField("network_type", StringType(), True),
        StructField("sessions", LongType(), True),
        StructField("avg_latency_ms", DoubleType(), True),
        StructField("avg_download_mbps", DoubleType(), True),
        StructField("dropped_connections", LongType(), True),
        StructField("drop_rate_pct", DoubleType(), True),
    ]
)


def read_stream_table(
    spark: SparkSession,
    path: str,
    schema=SESSION_EVENTS,
    max_files: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Read a growing Parquet folder incrementally, in file arrival order;
    ``file_glob`` picks the files of one feed in a shared landing folder."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(df: DataFrame, path: str, checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(path)


def stream_bronze(
    events: DataFrame, path: str, checkpoint: str, trigger: str = BRONZE_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Append every delivered session event, unchanged, to the bronze stream
    table.  Redeliveries are separate input rows and are kept."""
    return _start(events.select(*SESSION_EVENTS.fieldNames()), path, checkpoint, trigger, available_now)


def clean_events(bronze: DataFrame) -> DataFrame:
    """Keep events with positive latency and download (NULL fails) and add
    the signal category, performance tier and processing time.  No dedup."""
    kept = bronze.filter(
        F.coalesce((F.col("latency_ms") > 0) & (F.col("download_mbps") > 0), F.lit(False))
    )
    return kept.select(
        *SESSION_EVENTS.fieldNames(),
        fx.signal_category("signal_strength_dbm").alias("signal_category"),
        fx.performance_tier("download_mbps").alias("performance_tier"),
        F.current_timestamp().alias("_silver_timestamp"),
    )


def stream_silver(
    bronze: DataFrame, path: str, checkpoint: str, trigger: str = SILVER_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Clean and classify the bronze stream into the silver stream table."""
    return _start(clean_events(bronze), path, checkpoint, trigger, available_now)


def in_time() -> Column:
    """Whether a delivery arrived at most two hours after its event."""
    return F.unix_micros("arrived_at") - F.unix_micros("event_timestamp") <= MAX_LATENESS_MICROS


def hour_of(time: Column | str) -> Column:
    """Hours since 1970, the number of an hourly window."""
    return F.floor(F.unix_seconds(time) / HOUR_SECONDS).cast("long")


def first_deliveries(silver: DataFrame) -> DataFrame:
    """Each event once, as it was delivered first (ties by all columns), with
    the ``hours`` in which a delivery of it was in time.

    Over a stream this is a running aggregate: every micro-batch gives the
    events that it delivered, as they stand then.
    """
    rest = [c for c in silver.columns if c != "event_id"]
    first = F.min(F.struct("arrived_at", *[c for c in rest if c != "arrived_at"])).alias("first")
    hours = F.collect_set(F.when(in_time(), hour_of("event_timestamp"))).alias("hours")
    return silver.groupBy("event_id").agg(first, hours).select("event_id", *[F.col(f"first.{c}").alias(c) for c in rest], "hours")


def hourly_kpis(events: DataFrame) -> DataFrame:
    """Hourly KPIs per (hour window, location, network type) of events that
    stand once each.  An event counts only when its first delivery arrived at
    most two hours after it happened."""
    agg = events.filter(in_time()).groupBy(F.window("event_timestamp", "1 hour"), "location", "network_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        mean_r("latency_ms").alias("avg_latency_ms"),
        mean_r("download_mbps").alias("avg_download_mbps"),
        count_true("dropped_connection").alias("dropped_connections"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "location",
        "network_type",
        "sessions",
        "avg_latency_ms",
        "avg_download_mbps",
        "dropped_connections",
        pct_r("dropped_connections", "sessions").alias("drop_rate_pct"),
    )


def _tables(spark: SparkSession, path: str) -> PartTables:
    parts = [StructField("hour", LongType()), StructField("day", LongType())]
    return PartTables(spark, path, {"windows": StructType([*HOURLY_KPIS.fields, *parts])}, "day")


def _emit(tables: PartTables, hours: set[int], notes: dict) -> None:
    """Compute the windows of some hours from the stored events, and note which
    hours are still open."""
    if not hours:
        return tables.replace({}, [], notes) if notes != tables.notes() else None
    days = sorted({h // 24 for h in hours})
    folder, due = f"{tables.root}/events", F.col("hour").isin(sorted(hours))
    rows = tables.spark.read.option("basePath", folder).parquet(*[f"{folder}/day={d}" for d in days]).where(due)
    # The latest state of an event has its first delivery; it may lie in another hour.
    hour = hour_of("event_timestamp")
    events = first_deliveries(rows.drop("hour", "day")).drop("hours").where(hour.isin(sorted(hours)))
    hour = hour_of("window_start")
    windows = hourly_kpis(events).withColumns({"hour": hour, "day": F.floor(hour / 24).cast("long")})
    tables.replace({"windows": tables.read("windows", days).where(~due).unionByName(windows)}, days, notes)


def _batch_writer(path: str):
    """Store the events that a micro-batch changed, then compute the windows
    that it closes and those already emitted that it corrects.

    An event is stored again for every hour in which it ever counted, so a
    window learns when its event moved elsewhere.  A replayed batch adds the
    same rows, which count once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            seen = changed.agg(F.max("arrived_at").alias("newest"), F.array_distinct(F.flatten(F.collect_set("hours"))).alias("hours")).first()
            if seen["newest"] is None:
                return
            by_hour = changed.withColumn("hour", F.explode("hours")).drop("hours")
            write_table(by_hour.withColumn("day", F.floor(F.col("hour") / 24)), f"{path}/events", ["day"], mode="append")
        finally:
            changed.unpersist()
        tables = _tables(batch.sparkSession, path)
        notes = tables.notes()
        # An hour is over for good once arrivals are two hours past its end.
        over = int((seen["newest"].timestamp() - MAX_LATENESS_MICROS / 1e6) // HOUR_SECONDS)
        over, early = max(over, notes.get("over", 0)), set(notes.get("early", []))
        waiting = set(seen["hours"]) | set(notes.get("open", []))
        due = {h for h in waiting if h < over or h in early}
        _emit(tables, due, {"over": over, "open": sorted(waiting - due), "early": sorted(h for h in early if h >= over)})

    return write


def stream_hourly_kpis(
    silver: DataFrame, path: str, checkpoint: str, trigger: str = SILVER_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Keep the hourly windows of the gold stream table."""
    events = first_deliveries(silver)
    writer = events.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    conf = silver.sparkSession.conf
    before = conf.get(STATE_STORE_CONF, None)
    conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        return writer.start()  # keeps the settings of its start
    finally:
        conf.set(STATE_STORE_CONF, before) if before else conf.unset(STATE_STORE_CONF)


def read_hourly_kpis(spark: SparkSession, path: str) -> DataFrame:
    """The gold stream table's rows."""
    return _tables(spark, path).read("windows").select(*HOURLY_KPIS.fieldNames())


def close_windows(spark: SparkSession, path: str) -> None:
    """At the end of a bounded run over all input, emit the windows still open.
    Events of a later run that fall in them bring them up to date."""
    tables = _tables(spark, path)
    notes = tables.notes()
    if waiting := notes.get("open"):
        _emit(tables, set(waiting), notes | {"open": [], "early": sorted({*notes["early"], *waiting})})
