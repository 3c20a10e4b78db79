"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two columns of node numbers, in any order and with repeats;
    a link of a node to itself or to null is none.  One row (``node``,
    ``root``) for each node that is not its component's smallest; no links
    give no rows.  Links are moved to the smallest neighbour, first those to
    larger nodes and then those to smaller ones, until they form one star for
    each component; this takes few passes even for long chains.  Every pass is
    checkpointed, so a lost executor costs one pass at most.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    before = None
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        moved = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = moved.union(least).distinct().checkpoint()
    return stars
