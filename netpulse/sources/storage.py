"""Table locations, run identity and file-system helpers.

Layer tables are plain Parquet directories.  A job never overwrites the path
it reads: rewrites go to a new location.  Scratch and output roots come from
the session (``netpulse.lake.root``, else the cluster's shared
``spark.checkpoint.dir``), so every executor sees the same folder.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LAKE_ROOT_CONF = "netpulse.lake.root"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
#: Bytecode size above which the JVM leaves a method uncompiled.
COMPILED_BYTES = 8000


class SharedFolderMissing(RuntimeError):
    """No folder is configured that the driver and every executor share."""


@dataclass(frozen=True)
class RunStamp:
    """Identity of one job run: an 8-character batch id and its start time."""

    batch_id: str = field(default_factory=lambda: uuid.uuid4().hex[:8])
    at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``netpulse.lake.root`` when set,
    else the cluster's ``spark.checkpoint.dir``.

    With neither set, a single-process session gets a temporary folder of its
    own; on a cluster that folder would differ per machine, so it is an error.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise SharedFolderMissing(f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to storage that every executor reaches")
        root = tempfile.mkdtemp(prefix="netpulse-lake-")
        spark.conf.set(LAKE_ROOT_CONF, root)
    return root.rstrip("/")


def keep_plans_compiled(spark: SparkSession) -> None:
    """Let Spark run a plan in pieces where one generated method for it would
    be too large for the JVM to compile, which is several times slower.

    Wide aggregates such as the hourly KPI table are.  A limit that the
    session already has stays.
    """
    if spark.conf.get(METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(METHOD_LIMIT_CONF, COMPILED_BYTES)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/netpulse/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, in any file system that Spark reads."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def create_marker(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty marker file; False if it already exists."""
    fs, p = _fs(spark, path)
    return bool(fs.createNewFile(p))


def remove_marker(spark: SparkSession, path: str) -> None:
    """Delete a marker file this run created."""
    fs, p = _fs(spark, path)
    fs.delete(p, False)


def markers_beside(spark: SparkSession, path: str, prefix: str, within: dt.timedelta) -> list[str]:
    """Names of other markers in a marker's folder that begin with ``prefix``
    and are at most ``within`` older than it, by the file system's clock."""
    fs, p = _fs(spark, path)
    since = fs.getFileStatus(p).getModificationTime() - within.total_seconds() * 1000
    others = [s for s in fs.listStatus(p.getParent()) if s.getPath().getName() != p.getName()]
    return [s.getPath().getName() for s in others if s.getPath().getName().startswith(prefix) and s.getModificationTime() >= since]


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder."""
    fs, p = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that appears whole; False if the path exists."""
    fs, p = _fs(spark, path)
    draft = p.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.exists(p) and fs.rename(draft, p):
        return True
    fs.delete(draft, False)
    return False


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet layer table; with a schema, partition columns keep their
    declared types and the columns come back in schema order."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result once to the shared folder and read it back.

    Cuts the lineage: later stages reread the files when an executor is lost,
    and the planner sees the table's real size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    arranged: bool = False,
) -> None:
    """Write a layer table, replacing rows and schema (or appending).

    A partitioned write first rebalances rows on the partition columns, so
    each partition folder is written by few tasks (few files) while adaptive
    execution still splits an oversized partition and merges small ones.
    Rows that are already ``arranged`` for their files are written as they are.
    """
    if partition_by and not arranged:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class ManagedTableExists(RuntimeError):
    """A managed table already holds the name; it is never dropped."""


def register_table(spark: SparkSession, name: str, path: str, database: str = "netpulse") -> str:
    """Register (or re-point) an external Parquet table by name in the catalog.

    Only an external entry of the same name is replaced - dropping it removes
    no data.  A managed table of that name is left alone and raises.  Columns
    that were added to the entry with a comment (see ``add_column``) stay
    part of it, and read NULL until files hold them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    full = f"{database}.{name}"
    added = []
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType == "MANAGED":
            raise ManagedTableExists(f"{full} is a managed table; choose another name or database")
        added = [c for c in spark.catalog.listColumns(full) if c.description]
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=path, source="parquet")
    columns = spark.catalog.listColumns(full)
    if any(c.isPartition for c in columns):
        spark.catalog.recoverPartitions(full)
    for c in added:
        add_column(spark, full, c.name, c.dataType, c.description)
    return full


def add_column(spark: SparkSession, table: str, name: str, data_type: str, comment: str) -> None:
    """Add a nullable column to a catalog table's schema; one that it has only
    gets the comment.  Existing files are not rewritten; they read NULL for it."""
    safe = comment.replace("\\", "\\\\").replace("'", "\\'")
    if name in {c.name for c in spark.catalog.listColumns(table)}:
        spark.sql(f"ALTER TABLE {table} ALTER COLUMN `{name}` COMMENT '{safe}'")
        return
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {data_type} COMMENT '{safe}')")
