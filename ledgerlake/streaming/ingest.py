"""Streaming ingest of incoming operations with the batch ingest's acceptance rules.

Each micro-batch is one named ingest: its rows get ids above every id given before, and a
micro-batch that comes again after a failure adds only what is missing.  Batch and
streaming ingests may take turns on one ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.ingest import ingest_batch, max_operation_id
from ledgerlake.session import new_run_dir
from ledgerlake.sources.ledger_store import read_ledger_by_day, write_ledger_by_day
from ledgerlake.sources.schemas import OPERATION_COLUMNS, OPERATION_INBOX
from ledgerlake.sources.tables import Ledger, load_tables
from ledgerlake.streaming.sources import parquet_stream


class IngestBatches:
    """``foreachBatch`` handler appending accepted inbox rows to a day-stored ledger.

    ``stream`` names the stream: the same name and micro-batch are the same ingest.
    """

    def __init__(self, ledger: Ledger, ledger_path: str, work_path: str, stream: str):
        self.ledger, self.ledger_path, self.work_path, self.stream = ledger, ledger_path, work_path, stream
        self.above = max_operation_id(read_ledger_by_day(ledger.operations.sparkSession, ledger_path))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, self.ledger, self.ledger_path, self.work_path, f"{self.work_path}/quarantine",
                     f"{self.stream}-{batch_id}", self.above)


def ingest_operations_stream(inbox_stream: DataFrame, ledger: Ledger, ledger_path: str,
                             work_path: str, checkpoint: str, stream: str = "inbox",
                             available_now: bool = True) -> StreamingQuery:
    """Start ingesting ``inbox_stream`` into the ledger at ``ledger_path``.

    Every checkpoint needs a ``stream`` name of its own on the ledger.
    """
    handler = IngestBatches(ledger, ledger_path, work_path, stream)
    writer = inbox_stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_operations_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the ledger out by day, stream the inbox into it twice from one checkpoint
    (the second run finds nothing new), and return the appended rows."""
    ledger = load_tables(spark, tables_dir)
    root = new_run_dir(spark, "ingest-stream")
    write_ledger_by_day(ledger.operations, f"{root}/ledger")
    after = max_operation_id(ledger.operations)
    path = f"{tables_dir.rstrip('/')}/operation_inbox.parquet"
    for _ in range(2):
        ingest_operations_stream(parquet_stream(spark, path, OPERATION_INBOX), ledger,
                                 f"{root}/ledger", f"{root}/work",
                                 f"{root}/checkpoint").awaitTermination()
    stored = read_ledger_by_day(spark, f"{root}/ledger")
    return stored.where(F.col("id_operation") > F.lit(after)).select(*OPERATION_COLUMNS)
