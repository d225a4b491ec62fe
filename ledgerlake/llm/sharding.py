"""Global shuffle of a corpus into training shards in two passes.

The first pass scatters records by seeded hashes into buckets small enough for one task's
memory; the second shuffles each bucket in memory (Fisher-Yates) and writes it.  No sort of
the whole corpus is needed, and every record is moved once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents
from ledgerlake.session import new_run_dir

BUCKET_BYTES = 24 * 1024 * 1024


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash of the key is highest.

    Only the key and the number of shards decide.  With one shard more, a key either stays
    or moves to the new shard.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("draw"), F.lit(i).alias("shard"))
             for i in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def write_shuffled_shards(docs: DataFrame, path: str, shards: int = 8, id_col: str = "doc_id",
                          text_col: str = "text", seed: int = 7,
                          bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write every record to ``path`` in random order and return the written rows.

    Returned (and stored, one folder per shard): ``shard``, ``slot`` (the record's place in its
    shard, 0 upwards without gaps) and ``record``, a struct of all input columns, so no input
    name can clash.  The same rows and seed give the same shards and slots.  Null texts and
    ids are placed like any other; an empty table writes no record.  ``id_col`` should
    identify records: rows that share an id share a bucket.  Map columns are not supported.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 64
    total = docs.agg(F.sum(size.cast("long")).alias("bytes")).first()["bytes"] or 0
    per_shard = max(1, math.ceil(total / bucket_bytes / shards))
    key = F.col(id_col)
    bucket = (shard_of(key, shards, seed) * per_shard
              + F.pmod(F.xxhash64(F.lit(seed + 1), key), F.lit(per_shard))).cast("int").alias("bucket")

    # A bucket's first slot: the records in the buckets of its shard before it.  It travels
    # with the records as one extra row per bucket, so nothing is joined to them.
    before = Window.partitionBy(F.floor(F.col("bucket") / per_shard)).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    record = F.struct(F.col(id_col).alias("order"), F.struct(*docs.columns).alias("record")).alias("row")
    rows = docs.select(bucket, record, F.lit(None).cast("long").alias("first_slot"))
    first_slots = (docs.select(bucket).groupBy("bucket").count()
                   .select("bucket", F.lit(None).cast(rows.schema["row"].dataType).alias("row"),
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot")))
    shuffled = (rows.unionAll(first_slots)
                .repartitionById(shards * per_shard, F.col("bucket"))
                .groupBy("bucket")
                .agg(F.shuffle(F.sort_array(F.collect_list("row")), F.lit(seed)).alias("rows"),
                     F.max("first_slot").alias("first_slot"))
                .select("bucket", "first_slot", F.posexplode("rows").alias("at", "row"))
                .select(F.floor(F.col("bucket") / per_shard).cast("int").alias("shard"),
                        (F.col("first_slot") + F.col("at")).alias("slot"), "row.record"))
    shuffled.write.partitionBy("shard").parquet(path)
    return spark.read.schema(shuffled.schema).parquet(path).select("shard", "slot", "record")


def shuffled_shards_job(spark: SparkSession, tables_dir: str, shards: int = 8, seed: int = 7) -> DataFrame:
    """Shuffle the whole ``documents`` table into eight shards and list where each record went."""
    path = f"{new_run_dir(spark, 'shards')}/rows"
    written = write_shuffled_shards(read_documents(spark, tables_dir), path, shards, seed=seed)
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return written.select(
        F.col("record.doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("record.doc_id"), shards + 1, seed).alias("grown_shard"))
