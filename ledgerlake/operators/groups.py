"""Groups of members that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import pinned


def _closer(links: DataFrame) -> DataFrame:
    """Links between the same groups, with every member closer to its group's smallest.

    Members first link their larger neighbours to the smallest they know, then themselves and their
    smaller neighbours.  Neither step makes more links than it was given.
    """
    both = links.select("member", "lower").unionAll(links.select(F.col("lower").alias("member"), F.col("member").alias("lower")))
    smallest = both.groupBy("member").agg(F.min("lower").alias("low")).select("member", F.least("member", "low").alias("low"))
    upward = (both.where("lower > member").join(smallest, "member")
              .select(F.col("lower").alias("member"), F.col("low").alias("lower")).distinct())
    smallest = upward.groupBy("member").agg(F.min("lower").alias("low"))
    downward = upward.join(smallest, "member").select(F.col("lower").alias("member"), F.col("low").alias("lower"))
    return pinned(downward.where("member <> lower").unionAll(smallest.toDF("member", "lower")).distinct())


def linked_groups(uses: DataFrame, member: str, shared: str) -> DataFrame:
    """Members that share a value of ``shared``, directly or through others: ``member``, ``group_id`` (the
    group's smallest member) and ``members`` (their number).

    Rows with a NULL link nothing, and a member that shares with nobody has no row.  Everyone who has a value is
    linked to the smallest member who has it, never to each other, so a value that very many share makes one link for
    each.  The number of passes grows with the logarithm of the longest chain.
    """
    pairs = uses.where(F.col(member).isNotNull() & F.col(shared).isNotNull()).select(
        F.col(member).alias("member"), F.col(shared).alias("shared")).distinct()
    pairs = pinned(pairs)
    first = pairs.groupBy("shared").agg(F.min("member").alias("lower"))
    links = pinned(pairs.join(first, "shared").where("member <> lower").select("member", "lower").distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("member", "lower").cast("decimal(38,0)"))).first()
        if state == before:
            break
        links, before = _closer(links), state
    sizes = links.groupBy("lower").agg((F.count(F.lit(1)) + 1).alias("members"))
    return (links.join(sizes, "lower").select("member", F.col("lower").alias("group_id"), "members")
            .unionAll(sizes.select("lower", "lower", "members")).withColumnRenamed("member", member))
