"""Connected components of a link table, by Spark joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root): each node of ``links`` (a, b: long) with the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Links only ever
    move towards smaller nodes, so the graph becomes stars within a number of
    passes logarithmic in its size. Each pass is stored, so a lost executor
    repeats one pass at most. Minima are combined before they are shuffled and
    joined back as stored tables, so that the rows of a hub can be split.
    """
    stars = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    seen = None
    while True:
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        lowest = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.where("a <> b").distinct(), "links")
        lowest = materialize(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(lowest, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        stars = materialize(small.where("a <> b").distinct(), "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
