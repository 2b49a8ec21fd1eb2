"""The bronze, silver and hourly hops of the session stream, running together.

Each hop is a query of its own that reads what the hop before it stored, so one
can lag, fail or restart without the others.  They run on their triggers until
told to stop, and a later start continues every hop from its own checkpoint.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import features as fx
from ..sources.schemas import SESSION_EVENTS
from ..sources.storage import create_marker, exists, make_folder, read_table
from . import sessions as hops

POLL_SECONDS = 0.5


class LiveLayers:
    """The three stream tables under ``root``, kept up to date from ``events``."""

    def __init__(self, spark: SparkSession, events: DataFrame, root: str):
        self.spark, self.events, self.root = spark, events, root.rstrip("/")
        self.queries: list[StreamingQuery] = []
        self.stop_marker = ""

    def _path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def _start(self, layer: str, **when) -> StreamingQuery:
        """Start one hop, on its trigger or over what there is now."""
        checkpoint = f"{self.root}/_checkpoints/{layer}"
        if layer == "bronze":
            return hops.stream_bronze(self.events, self._path("bronze"), checkpoint, **when)
        source, schema = {"silver": ("bronze", SESSION_EVENTS), "gold": ("silver", hops.SILVER_EVENTS)}[layer]
        make_folder(self.spark, self._path(source))
        rows = hops.read_stream_table(self.spark, self._path(source), schema)
        run = {"silver": hops.stream_silver, "gold": hops.stream_hourly_kpis}[layer]
        return run(rows, self._path(layer), checkpoint, **when)

    def start(self) -> str:
        """Start all hops; the path of the file that asks this run to stop."""
        self.stop_marker = f"{self.root}/_stop/{uuid.uuid4().hex}"
        self.queries = [self._start(layer) for layer in ("bronze", "silver", "gold")]
        return self.stop_marker

    def request_stop(self) -> None:
        """Ask the run to stop, as any other process can by creating the file."""
        create_marker(self.spark, self.stop_marker)

    def run_until_stopped(self) -> None:
        """Wait for a stop request.  A hop that fails stops the others too."""
        try:
            while not exists(self.spark, self.stop_marker) and all(q.isActive for q in self.queries):
                time.sleep(POLL_SECONDS)
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop each hop after the micro-batch that it is working on."""
        failed = [q.exception() for q in self.queries if not q.isActive and q.exception()]
        for query in self.queries:
            while query.isActive and query.status["isTriggerActive"]:
                time.sleep(POLL_SECONDS)
            query.stop()
        self.queries = []
        if failed:
            raise failed[0]

    def catch_up(self) -> None:
        """Take every hop through all that has landed, then emit open windows."""
        for layer in ("bronze", "silver", "gold"):
            self._start(layer, available_now=True).awaitTermination()
        hops.close_windows(self.spark, self._path("gold"))

    def rows_per_date(self) -> DataFrame:
        """Per event date, the rows of the bronze and silver tables and the
        sessions of the hourly windows."""
        bronze = read_table(self.spark, self._path("bronze"), SESSION_EVENTS).select(fx.utc_date("event_timestamp").alias("event_date"), F.lit(0).alias("layer"), F.lit(1).alias("n"))
        silver = read_table(self.spark, self._path("silver"), hops.SILVER_EVENTS).select(fx.utc_date("event_timestamp"), F.lit(1), F.lit(1))
        hourly = hops.read_hourly_kpis(self.spark, self._path("gold")).select(fx.utc_date("window_start"), F.lit(2), "sessions")
        names = ("bronze_rows", "silver_rows", "hourly_sessions")
        total = lambda i: F.coalesce(F.sum(F.when(F.col("layer") == i, F.col("n"))), F.lit(0)).alias(names[i])
        return bronze.unionAll(silver).unionAll(hourly).groupBy("event_date").agg(*map(total, range(3)))
