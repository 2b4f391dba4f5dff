"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.operators.stage import only_last_stays, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of an edge.

    ``edges`` has numeric columns ``a`` and ``b``.  Each round hangs every node
    and its larger neighbours to its smallest neighbour, then the smaller ones
    too, which halves long paths; the edges end up as stars.  Rounds are
    written out, so a lost executor costs one round.
    """
    with only_last_stays(edges.sparkSession):
        star = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "star-edges")
        before = None
        while True:
            both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
            smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
            larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
            lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
            linked = larger.join(lowest, "a")
            star = stage(linked.select("a", F.col("root").alias("b")).union(linked.where("b <> root").select("b", "root")).where("a <> b").distinct(), "star-edges")
            state = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if state == before:
                break
            before = state
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(star.select("b", "b").distinct())
