"""Streaming append of the user-check log into the day-stored log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerlake.session import new_run_database, new_run_dir
from ledgerlake.sources.log_store import DAY, log_inventory, store_log_by_day
from ledgerlake.sources.schemas import LOG_CHECK_USER
from ledgerlake.streaming.sources import parquet_stream

class StoreLogBatches:
    """``foreachBatch`` handler appending log rows to ``table``, each row once.

    Before a micro-batch is appended, the files that its days hold are noted.  When the same
    micro-batch comes again, rows in any other file are what the interrupted append left, and
    only the missing rows are added.  Nothing else may append to the table meanwhile.
    """

    def __init__(self, table: str, work_path: str):
        self.table, self.work_path = table, work_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_log_by_day(batch.limit(0), self.table, mode="append")
        days = [row[0] for row in batch.select(F.to_date("dt")).distinct().collect()]  # calendar days
        stored = spark.table(self.table).where(F.col(DAY).isin(days)).withColumn("_file", F.col("_metadata.file_path"))
        note = f"{self.work_path}/files/batch={batch_id}"
        try:
            noted = spark.read.schema("_file string").parquet(note)
        except AnalysisException:
            stored.select("_file").distinct().write.parquet(note)
        else:
            batch = batch.exceptAll(stored.join(noted, "_file", "left_anti").select(*batch.columns))
        store_log_by_day(batch, self.table, mode="append")


def store_log_stream(log_stream: DataFrame, table: str, work_path: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append every incoming log row, unchanged, under ``day = date(dt)`` of the catalogue table."""
    writer = (log_stream.writeStream.foreachBatch(StoreLogBatches(table, work_path))
              .option("checkpointLocation", f"{work_path}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def store_log_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log into a day-stored table, then run again from the same checkpoint
    (which finds nothing new); the stored days with their row counts."""
    table, work = f"{new_run_database(spark, 'streamed_log')}.log_check_user", new_run_dir(spark, "log-stream")
    path = f"{tables_dir.rstrip('/')}/log_check_user.parquet"
    for _ in range(2):
        store_log_stream(parquet_stream(spark, path, LOG_CHECK_USER), table, work).awaitTermination()
    return log_inventory(spark, table)
