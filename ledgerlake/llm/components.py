"""Connected components of a link table, by joins and sums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import staged


def contracted(links: DataFrame) -> DataFrame:
    """Links (``a`` > ``b``) of the same components, closer to stars around the smallest nodes.

    Large star: every node links its larger neighbours to its smallest one.  Small star: it links
    itself and its smaller neighbours to the smallest of them.
    """
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest)
    return staged(small.where("a <> b").distinct(), "components")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links`` (``a``, ``b``).

    Links are contracted until each component is a star.  They never leave the cluster, and the
    number of steps grows with the logarithm of the longest chain.
    """
    links, before = links.toDF("a", "b").where("a <> b"), None
    while True:
        links = contracted(links)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
