"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on each node's least neighbour.

    With ``larger`` a node re-hangs its greater neighbours, otherwise its
    smaller ones and itself; both keep the components as they are.
    """
    pairs = edges if not larger else edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    hung = pairs.join(least, "u")
    if larger:
        moved = hung.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = hung.select(F.col("v").alias("u"), F.col("least").alias("v")).unionAll(
            least.select("u", F.col("least").alias("v"))
        )
    return moved.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component): each linked node with the least node it can reach.

    ``edges`` has two columns of comparable ids.  Rows with a null end and
    self-links are ignored; nodes without a link do not appear.  The number of
    passes grows with the logarithm of the longest chain, each pass is two
    grouped minima and joins, and only a count and a checksum reach the driver.
    """
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    now, before = stored(now, "components"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = stored(_star(_star(now, larger=True), larger=False), "components")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(now.select("v", "v").distinct())
