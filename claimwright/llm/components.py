"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.common import store


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is the smallest node of its component.

    Each pass hangs a node's larger neighbours under its smallest one, then its
    smaller neighbours under the smallest of them, which at least halves long
    paths.  Every pass is written to the shared folder; it ends when a pass
    changes no pair."""
    def pairs(x: str, y: str) -> DataFrame:
        return links.select(F.greatest(x, y).alias("node"), F.least(x, y).alias("root")).where("node <> root").distinct()

    now, before = store(pairs(a, b), "components"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now
        before = state
        both = now.union(now.select("root", "node")).toDF("hub", "other")
        least = both.groupBy("hub").agg(F.min("other").alias("low")).select("hub", F.least("hub", "low").alias("low"))
        large = both.where("other > hub").join(least, "hub").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                                           F.struct("node", F.col("low").alias("root")))).alias("p")).select("p.*"))
        now = store(small.where("node <> root").distinct(), "components")
