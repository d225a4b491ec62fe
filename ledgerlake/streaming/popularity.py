"""Running operation counts per type over the ledger read as a stream.

Counts are kept as streaming state (one row per type); each micro-batch
re-numbers the complete, small count table and replaces the published
ranking, so readers always see a consistent snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.ranking import rank_by_count
from ledgerlake.session import new_run_dir
from ledgerlake.sources.schemas import OPERATIONS
from ledgerlake.sources.tables import Ledger, load_tables
from ledgerlake.streaming.sources import parquet_stream

RANKING_SCHEMA = "popularity int, id_type_oper int, operation_type string, operations bigint"


def popularity_stream(ops_stream: DataFrame, ledger: Ledger, ranking_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Maintain counts per type (unknown types drop) and publish the numbered ranking."""
    types = ledger.dimensions().type_opers.select(
        "id_type_oper", F.col("name_oper").alias("operation_type"))
    counts = (ops_stream.join(types, "id_type_oper")
              .groupBy("id_type_oper", "operation_type")
              .agg(F.count(F.lit(1)).alias("operations")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_by_count(batch).select("popularity", "id_type_oper", "operation_type",
                                             "operations")
        ranked.write.mode("overwrite").parquet(f"{ranking_path}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_ranking(spark: SparkSession, ranking_path: str) -> DataFrame:
    """The ranking published by the latest committed micro-batch."""
    published = spark.read.schema(RANKING_SCHEMA + ", batch bigint").parquet(ranking_path)
    last = published.agg(F.max("batch")).first()[0]
    return published.where(F.col("batch") == F.lit(last)).drop("batch")


def popularity_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = load_tables(spark, tables_dir)
    root = new_run_dir(spark, "popularity-stream")
    source = parquet_stream(spark, f"{tables_dir.rstrip('/')}/operations.parquet", OPERATIONS)
    popularity_stream(source, ledger, f"{root}/ranking", f"{root}/checkpoint").awaitTermination()
    return latest_ranking(spark, f"{root}/ranking")
