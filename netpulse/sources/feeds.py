"""Raw feed readers and the bronze ingest jobs.

Bronze keeps the feed exactly as it landed - one row per input row, repeated
rows and dirt included - and adds four lineage columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import schemas
from .storage import RunStamp, read_table, register_table, write_table

# Raw table names in a feed folder, and the bronze tables they load.
SESSION_FEED = "session_records"
SIGNAL_FEED = "signal_readings"
SUBSCRIBER_FEED = "subscriber_feed"
UPDATES_FEED = "subscriber_updates"
EVENTS_FEED = "session_events"
SITE_FEED = "site_registry"

BRONZE_TABLES = {
    SESSION_FEED: ("bronze_5g_network", ["network_type"]),
    SIGNAL_FEED: ("bronze_signal_metrics", ["network_type"]),
    SUBSCRIBER_FEED: ("bronze_customer_churn", []),
}

FEED_SCHEMAS: dict[str, StructType] = {
    SESSION_FEED: schemas.SESSION_RECORDS,
    SIGNAL_FEED: schemas.SIGNAL_READINGS,
    SUBSCRIBER_FEED: schemas.SUBSCRIBER_FEED,
    UPDATES_FEED: schemas.SUBSCRIBER_UPDATES,
    EVENTS_FEED: schemas.SESSION_EVENTS,
    SITE_FEED: schemas.SITE_REGISTRY,
}


def feed_path(folder: str, name: str) -> str:
    """Location of a raw table in a landing folder (one Parquet table per name)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a raw feed with its declared schema; nothing is inferred.

    ``fmt="csv"`` reads headed CSV files bound by position, as feeds land
    from collectors; malformed fields become NULL.
    """
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


#: Dialect of the landing files: a NULL is an empty field and empty text is
#: ``""``; quotes are doubled; white space and line breaks belong to the value.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Stands for an empty field while a file is read, so that it differs from ``""``.
NO_VALUE = "\x01no value\x01"


def read_csv_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A raw feed from headed CSV files with its declared columns and types.

    ``source_file`` and ``file_time`` are not in the files: they are the file's
    own path and time, unless its folder is named ``source_file=...``.  A field
    that does not fit its type is NULL, and its row stays.
    """
    schema = FEED_SCHEMAS[feed]
    landed = ("source_file", "file_time")
    fields = StructType([f for f in schema if f.name not in landed])
    reader = spark.read.options(**CSV_DIALECT | {"emptyValue": "", "nullValue": NO_VALUE, "multiLine": "true", "mode": "PERMISSIVE"})
    rows = reader.schema(fields).option("recursiveFileLookup", "true").csv(path)
    folder = F.regexp_extract("_metadata.file_path", "/source_file=([^/]*)/[^/]*$", 1)
    # Escaped once in the folder's name and once in the path.
    decoded = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    name = F.when(folder != "", decoded(decoded(folder))).otherwise(F.col("_metadata.file_path"))
    return rows.select("*", name.alias("source_file"), F.col("_metadata.file_modification_time").alias("file_time"))


def csv_load_report(bronze: DataFrame, feed: str) -> DataFrame:
    """Rows and filled fields that each file brought into a bronze table."""
    fields = [f.name for f in FEED_SCHEMAS[feed] if f.name not in ("source_file", "file_time")]
    filled = sum((F.count(c) for c in fields[1:]), F.count(fields[0]))
    return bronze.groupBy(F.lit(feed).alias("feed"), "source_file").agg(F.count("*").alias("row_count"), filled.alias("filled_values"))


def read_named_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_feed(spark, feed_path(folder, name), FEED_SCHEMAS[name])


def stamp_lineage(df: DataFrame, run: RunStamp, source_col: str = "source_file") -> DataFrame:
    """Add ``_ingestion_timestamp``, ``_source_file``, ``_batch_id`` and ``_layer``.

    The source file comes from the feed's own ``source_file`` column when it
    has one, else from the scanned file's path.
    """
    source = F.col(source_col) if source_col in df.columns else F.col("_metadata.file_path")
    return df.withColumns(
        {
            "_ingestion_timestamp": F.lit(run.at).cast("timestamp"),
            "_source_file": source,
            "_batch_id": F.lit(run.batch_id),
            "_layer": F.lit("bronze"),
        }
    )


def to_bronze(raw: DataFrame, run: RunStamp) -> DataFrame:
    """Bronze rows of a raw feed: the rows unchanged plus lineage."""
    return stamp_lineage(raw, run)


def ingest_bronze(
    spark: SparkSession,
    raw: DataFrame,
    out_path: str,
    table_name: str,
    partition_by: list[str],
    run: RunStamp,
    schema: StructType,
) -> tuple[DataFrame, int]:
    """Write a raw feed as a bronze table, replacing earlier rows and schema,
    register it by name and return the stored table with its row count.

    Feeds are partitioned by columns of few values, so each task writes few
    files and the rows need no shuffle.
    """
    write_table(to_bronze(raw, run), out_path, partition_by, arranged=True)
    register_table(spark, table_name, out_path)
    stored = read_table(spark, out_path, schema)
    return stored, stored.count()
