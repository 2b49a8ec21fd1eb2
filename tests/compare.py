"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = [
    "session_records",
    "signal_readings",
    "subscriber_feed",
    "subscriber_updates",
    "session_events",
    "site_registry",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "as_tuple"):  # Decimal
        return ("num", round(float(v), 6))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return ("val", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    got = spark_df.collect()
    cols, want = duckdb_rows(folder, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g, w = normalized(got), normalized(want)
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
