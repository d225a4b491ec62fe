"""Exact deduplication that takes frequent texts out before the shuffle.

A text copied millions of times would send all its rows to one task.  A mergeable
Misra-Gries sketch finds every digest frequent enough to matter; exact counts and winners
of those few digests are computed with map-side sums and broadcast, so their rows are
settled where they lie.  The remaining digests have small groups and shuffle normally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import WHITE_SPACE, read_documents, staged, with_row_key, without

#: Most digests that are broadcast, and counters the sketch keeps to find them.
FREQUENT_DIGESTS = 1000
TRACKED_DIGESTS = 8192
#: Partial sketches are merged in this many groups before the last merge.
SKETCH_GROUPS = 256


def frequent_digests(keyed: DataFrame, top: int = FREQUENT_DIGESTS,
                     tracked: int = TRACKED_DIGESTS) -> DataFrame:
    """At most ``top`` distinct ``digest`` values, every very frequent one among them.

    The sketch misses no digest that holds more than about ``4 / tracked`` of the rows
    unless ``top`` others are more frequent.
    """
    partial = (keyed.select("digest", (F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
               .groupBy("part").agg(F.expr(f"approx_top_k_accumulate(digest, {tracked})").alias("sketch")))
    # Grouped, since a combined sketch of an empty shuffle partition fails.
    merged = partial.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    return (merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {top})")).alias("found"))
            .select("found.item").where("item IS NOT NULL").distinct().withColumnRenamed("item", "digest"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     top: int = FREQUENT_DIGESTS, tracked: int = TRACKED_DIGESTS) -> DataFrame:
    """One row per input row: the id, its group's surviving id and size, and the digest.

    Texts are equal when they are identical without ASCII white space; a null text counts as
    empty.  The text with the most code points survives, then the smallest id.  Rows that
    repeat an id with an equal text count towards ``group_size`` and share one verdict.
    An empty table gives an empty result.  Columns: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = staged(docs.select(
        F.col(id_col).alias("doc_id"), F.char_length(text).alias("chars"),
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest")), "exact-dedup")
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").alias("keep_id")))

    candidates = F.broadcast(frequent_digests(keyed, top, tracked))
    winners = staged(keyed.join(candidates, "digest", "left_semi").groupBy("digest")
                     .agg(best["keep_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                     "exact-dedup-frequent")
    frequent = keyed.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = (keyed.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
              .withColumn("keep_id", best.over(group)["keep_id"])
              .withColumn("group_size", F.count(F.lit(1)).over(group)))
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
               F.col("digest").alias("text_sha256")]
    return frequent.select(*columns).unionAll(others.select(*columns))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that survive exact deduplication, one row each, with their own columns."""
    rows, key = with_row_key(docs, id_col, text_col)
    groups = staged(duplicate_groups(rows, key, text_col), "exact-groups")
    return without(rows, groups.where("NOT kept").select("doc_id"), key).select(*docs.columns)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of equal documents stays, over the whole ``documents`` table."""
    return duplicate_groups(read_documents(spark, tables_dir))
