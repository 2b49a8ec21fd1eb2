"""CSV landing files: every field comes back as it was."""

from __future__ import annotations

from pyspark.sql import functions as F

from netpulse import jobs
from netpulse.sources import feeds, schemas
from netpulse.sources.storage import new_run_dir

# Made up for the test: texts that CSV files easily change.
ODD_TEXTS = [None, "", " ", " a ", "a,b", 'say "x"', '"', '""', "two\nlines", "cr\r\nlf", "\t", "\\", '\\"', "#x", "null", "NaN", "éß中", "N/A", "\\N", "'"]


def test_files_round_trip(spark):
    texts = [(i, t, ODD_TEXTS[-i % 20]) for i, t in enumerate(ODD_TEXTS * 2)]
    numbers = [None, 0.1 + 0.2, float("nan"), -0.0, 1e300, 5e-324, float("inf"), 123456789.123]
    rows = [(t, u, numbers[i % len(numbers)]) for i, t, u in texts]
    base = spark.createDataFrame(rows, "record_time string, location string, latency_ms double")
    known = {f.name for f in base.schema}
    session = base.select(*[F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SESSION_RECORDS])
    session = session.withColumn("carrier", F.col("location")).drop("source_file", "file_time")
    root = new_run_dir(spark, "landing")
    for feed in feeds.BRONZE_TABLES:
        rows = session if feed == feeds.SESSION_FEED else spark.createDataFrame([], feeds.FEED_SCHEMAS[feed]).drop("source_file", "file_time")
        rows.coalesce(2).write.options(**feeds.CSV_DIALECT).csv(f"{root}/{feed}")
    report = jobs.csv_feed_load(spark, root, f"{root}/bronze").collect()
    got = spark.table("netpulse.bronze_5g_network")
    key = lambda df: sorted(repr(tuple(r)) for r in df.select(*session.columns).collect())
    assert key(got) == key(session)
    assert sum(r.row_count for r in report) == session.count()
    assert sum(r.filled_values for r in report) == sum(v is not None for r in session.collect() for v in r)
    assert got.where("_layer = 'bronze' and source_file like '%.csv' and file_time is not null").count() == session.count()


def test_fields_that_do_not_fit_are_null(spark, tmp_path):
    names = [f for f in schemas.SUBSCRIBER_FEED.fieldNames() if f != "source_file"]
    values = {"customer_id": "1", "senior_citizen": "maybe", "tenure": "12", "monthly_charges": "9,5 €", "total_charges": " "}
    (tmp_path / "a.csv").write_text(",".join(names) + "\n" + ",".join(f'"{values[n]}"' if n in values else "" for n in names) + "\n")
    r = feeds.read_csv_feed(spark, str(tmp_path), feeds.SUBSCRIBER_FEED).collect()
    assert [(x.customer_id, x.senior_citizen, x.tenure, x.monthly_charges, x.total_charges) for x in r] == [("1", None, 12, None, " ")]
