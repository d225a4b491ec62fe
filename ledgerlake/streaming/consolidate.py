"""Continuous daily consolidation into the daily summary table.

Each micro-batch sums its operations per day, user, type and direction and adds these
partial sums to those before, so a busy account is a few rows before anything is joined.  A day closes
once the latest ``dt`` seen, minus the lateness, has reached its end.  Days that close, and
closed days that late rows fall on, are valued from all their partial sums and written
whole into the summary.  Everything a micro-batch writes replaces what an earlier attempt
at the same micro-batch wrote, so restarts lose and repeat nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.periods import ts_lit
from ledgerlake.operators.measures import ledger_partials, sum_measures, value_partials
from ledgerlake.plans.summary import new_summary
from ledgerlake.session import new_run_dir
from ledgerlake.sources.schemas import OPERATIONS
from ledgerlake.sources.summary_store import KEY, DailySummary
from ledgerlake.sources.tables import Ledger, load_tables
from ledgerlake.streaming.levels import FANOUT, MergedSums
from ledgerlake.streaming.sources import parquet_stream

PARTIALS = ("report_date date, id_user bigint, id_type_oper int, move tinyint, amount decimal(38,5), rows bigint")
SEEN = "latest timestamp_ntz"


class ConsolidateBatches:
    """``foreachBatch`` handler that keeps ``summary`` current from operations."""

    def __init__(self, ledger: Ledger, summary: DailySummary, work_path: str, lateness: _dt.timedelta,
                 fanout: int = FANOUT):
        self.ledger, self.summary, self.work_path, self.lateness = ledger, summary, work_path, lateness
        self.partials = MergedSums(f"{work_path}/partials", PARTIALS, ["report_date", "id_user", "id_type_oper", "move"],
                                   fanout)

    def _latest(self, spark: SparkSession, batch_id: int) -> _dt.datetime | None:
        """The latest ``dt`` up to a micro-batch.  Two files take turns, so an attempt never replaces what it reads."""
        if batch_id < 0:
            return None
        return spark.read.schema(SEEN).parquet(f"{self.work_path}/seen/{batch_id % 2}").first()["latest"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.where(F.col("dt").isNotNull())
        sums = ledger_partials(dated, [F.to_date("dt").alias("report_date")])
        added = self.partials.add(sums.withColumn("amount", F.col("amount").cast("decimal(38,5)")), batch_id)
        before = self._latest(spark, batch_id - 1)
        (dated.agg(F.greatest(F.max("dt"), ts_lit(before) if before else F.max("dt")).alias("latest"))
         .write.mode("overwrite").parquet(f"{self.work_path}/seen/{batch_id % 2}"))
        latest = self._latest(spark, batch_id)
        if latest is None:
            return
        still_open = (latest - self.lateness).date()
        was_open = (before - self.lateness).date() if before else still_open

        closed = self.partials.read(spark, batch_id + 1).where(F.col("report_date") < F.lit(still_open))
        days = {row[0] for rows in (added.where(F.col("report_date") < F.lit(still_open)),
                                    closed.where(F.col("report_date") >= F.lit(was_open)))
                for row in rows.select("report_date").distinct().collect()}  # calendar days
        if days:
            summed = self.partials.summed(closed.where(F.col("report_date").isin(sorted(days))))
            self.summary.write_days(sum_measures(value_partials(summed, self.ledger), KEY))
            self.summary.record_progress(still_open - _dt.timedelta(days=1))


def consolidate_stream(ops_stream: DataFrame, ledger: Ledger, summary: DailySummary, work_path: str,
                       lateness: _dt.timedelta = _dt.timedelta(hours=1),
                       available_now: bool = True) -> StreamingQuery:
    """Start keeping ``summary`` current; partial sums and the checkpoint live under ``work_path``."""
    writer = (ops_stream.writeStream.foreachBatch(ConsolidateBatches(ledger, summary, work_path, lateness))
              .option("checkpointLocation", f"{work_path}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def consolidate_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored operations through the consolidation until caught up; the stored summary."""
    summary = new_summary(spark)
    source = parquet_stream(spark, f"{tables_dir.rstrip('/')}/operations.parquet", OPERATIONS)
    consolidate_stream(source, load_tables(spark, tables_dir), summary,
                       new_run_dir(spark, "consolidate-stream")).awaitTermination()
    return summary.read()
