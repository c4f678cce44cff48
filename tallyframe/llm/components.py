"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (a, b).

    Each round every node joins its neighbour with the lowest hash, follows that one's
    choice up to seven steps further, and links are drawn anew between the joined nodes.
    Hashes differ from round to round, so the links shrink by a constant factor whatever
    their shape. No links give an empty result.
    """
    links = stored(links.where("a != b").select("a", "b").distinct())
    nodes = stored(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("at", F.col("id")))
    turn = 0
    while not links.isEmpty():
        rank = lambda name, turn=turn: F.struct(F.xxhash64(F.lit(turn), F.col(name)), F.col(name).alias("id"))
        both = links.union(links.select("b", "a"))
        joined = stored(
            both.groupBy("a").agg(F.min(rank("b")).alias("low")).select(
                F.col("a").alias("old"), F.least(rank("a"), F.col("low"))["id"].alias("new")
            )
        )
        for _ in range(3):
            onward = joined.select(F.col("old").alias("new"), F.col("new").alias("next"))
            joined = joined.join(onward, "new").select("old", F.col("next").alias("new"))
        joined = stored(joined)
        nodes = stored(
            nodes.join(joined, F.col("at") == F.col("old"), "left").select("id", F.coalesce("new", "at").alias("at"))
        )
        end = lambda side: joined.select(F.col("old").alias(side), F.col("new").alias(f"new_{side}"))
        links = stored(
            links.join(end("a"), "a").join(end("b"), "b").where("new_a != new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct()
        )
        turn += 1
    smallest = nodes.groupBy("at").agg(F.min("id").alias("component"))
    return nodes.join(smallest, "at").select("id", "component")
