"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (u, v) but the roots: the smallest id it can reach.

    Each round hangs the larger neighbours of every id on its smallest neighbour, then
    its smaller ones.  The links shrink to one star per component in few rounds.  Only
    sums leave the executors; no group is gathered, so a component may be of any size.
    """
    links = materialize(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .filter("u != v").distinct())
    mark = None
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = materialize(small.select("e.*").filter("u != v").distinct())
        # xxhash64 halves keep the sum far from overflow.
        now = links.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("u", "v"), 32))).first()
        if now == mark:
            return links.select(F.col("u").alias("id"), F.col("v").alias("root"))
        mark = now
