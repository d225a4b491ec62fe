"""Every account's current balance, kept from operations read as a stream.

An operation counts once however often it is sent, and no longer once a differing copy of it arrives.
Each micro-batch is compared with the stored copies of its own operations, which gives the operations
that begin or cease to count.  What they change is added per account and second, so taking one back is
one more addition, and the latest time of an account stays right as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerlake.functions.money import signed_amount
from ledgerlake.session import new_run_dir
from ledgerlake.sources.schemas import OPERATION_COLUMNS, OPERATIONS
from ledgerlake.streaming.levels import FANOUT, MergedSums
from ledgerlake.streaming.sources import parquet_stream

COPIES = ("id_block bigint, id_operation bigint, dt timestamp_ntz, id_user bigint, id_type_oper int, move tinyint, "
          "amount_oper decimal(19,5), copies bigint")
CHANGES = "day date, id_user bigint, dt timestamp_ntz, balance decimal(38,5), operations bigint"
IDS_PER_BLOCK = 10_000_000


def counted_changes(received: DataFrame, earlier: DataFrame) -> DataFrame:
    """What ``received`` copies change, given all ``earlier`` copies of the same operations.

    An operation counts while all its copies are identical.  One that begins to count adds its amount and
    1 to ``operations``; one that ceases to takes both back.
    """
    content = F.struct(*OPERATION_COLUMNS[1:])
    known = F.when(F.col("known"), content)
    per_id = (received.select(*OPERATION_COLUMNS, F.lit(False).alias("known"))
              .unionAll(earlier.select(*OPERATION_COLUMNS, F.lit(True).alias("known")))
              .repartition("id_operation").groupBy("id_operation")
              .agg(F.min(content).alias("least"), F.max(content).alias("greatest"),
                   F.min(known).alias("known_least"), F.max(known).alias("known_greatest")))
    identical = F.col("least").eqNullSafe(F.col("greatest"))
    begins = F.col("known_least").isNull() & identical
    ceases = F.col("known_least").isNotNull() & F.col("known_least").eqNullSafe(F.col("known_greatest")) & ~identical
    return (per_id.withColumn("sign", F.when(begins, 1).when(ceases, -1)).where("sign IS NOT NULL")
            .select("sign", F.coalesce("known_least", "least").alias("operation")).select("sign", "operation.*")
            .where("dt IS NOT NULL AND id_user IS NOT NULL")
            .select(F.to_date("dt").alias("day"), "id_user", "dt", (signed_amount() * F.col("sign")).alias("balance"),
                    F.col("sign").alias("operations")))


class BalanceBatches:
    """``foreachBatch`` handler that keeps balances under ``work_path``.

    Everything a micro-batch writes replaces what an earlier attempt at it wrote.  Copies are stored by
    blocks of ids, so a micro-batch reads only the blocks that its own ids fall in.  They are stored as
    received and summed when folders are merged.
    """

    def __init__(self, work_path: str, fanout: int = FANOUT):
        self.marks = f"{work_path}/batches"
        self.copies = MergedSums(f"{work_path}/copies", COPIES, ["id_block", *OPERATION_COLUMNS], fanout)
        self.changes = MergedSums(f"{work_path}/changes", CHANGES, ["day", "id_user", "dt"], fanout, sum_in_place=True)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        block = F.coalesce(F.floor(F.col("id_operation") / IDS_PER_BLOCK), F.lit(-1)).alias("id_block")
        received = self.copies.add(batch.select(block, *OPERATION_COLUMNS, F.lit(1).cast("bigint").alias("copies")), batch_id)
        blocks = [row[0] for row in received.select("id_block").distinct().collect()]  # one per ten million ids
        ids = received.select(F.col("id_operation").alias("id"))
        earlier = (self.copies.read(spark, batch_id).where(F.col("id_block").isin(blocks))
                   .join(ids, F.col("id_operation").eqNullSafe(F.col("id")), "left_semi"))
        self.changes.add(counted_changes(received, earlier).to(self.changes.read(spark, 0).schema), batch_id)
        # Two files take turns, so one that tells the number of finished micro-batches is always there.
        (spark.range(batch_id + 1, batch_id + 2).toDF("finished").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.marks}/turn={batch_id % 2}"))

    def balances(self, spark: SparkSession) -> DataFrame:
        """The balance, number of operations and latest time of every account after the last finished micro-batch."""
        try:
            finished = spark.read.schema("finished bigint, turn int").parquet(self.marks).agg(F.max("finished")).first()[0]
        except AnalysisException:  # nothing has arrived yet
            finished = 0
        per_second = self.changes.read_summed(spark, finished or 0)
        return (per_second.groupBy("id_user")
                .agg(F.sum("balance").cast("decimal(38,5)").alias("balance"), F.sum("operations").alias("operations"),
                     F.max(F.when(F.col("operations") > 0, F.col("dt"))).alias("last_dt"))
                .where("operations > 0"))


def live_balances(ops_stream: DataFrame, work_path: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping balances from ``ops_stream``; read them with ``BalanceBatches(work_path).balances(spark)``."""
    writer = (ops_stream.writeStream.foreachBatch(BalanceBatches(work_path))
              .option("checkpointLocation", f"{work_path}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored operations until caught up; every account's balance."""
    work = new_run_dir(spark, "live-balances")
    live_balances(parquet_stream(spark, f"{tables_dir.rstrip('/')}/operations.parquet", OPERATIONS), work).awaitTermination()
    return BalanceBatches(work).balances(spark)
