"""A record of what was ingested into a day-stored ledger, kept beside it.

Every ingest notes its rows' ids before it appends them and once more when it has finished.
The next ids follow from this record, and a repeated ingest is recognised by its name, so
neither needs a search through the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlake.sources.ledger_store import append_to_ledger, read_ledger_by_day
from ledgerlake.sources.schemas import OPERATION_COLUMNS

ENTRY = "name string, after bigint, last bigint, finished boolean"


class IngestLog:
    """The ingests into the ledger at ``ledger_path``, one at a time."""

    def __init__(self, spark: SparkSession, ledger_path: str):
        self.spark, self.ledger_path = spark, ledger_path
        self.path = f"{ledger_path.rstrip('/')}-ingests"

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(ENTRY).parquet(self.path)
        except AnalysisException:  # nothing ingested yet
            return self.spark.createDataFrame([], ENTRY)

    def find(self, name: str) -> tuple[int, int, bool] | None:
        """The ids (after, last) of an ingest and whether it finished, or None."""
        found = self.entries().where(F.col("name") == name).agg(
            F.max("after").alias("after"), F.max("last").alias("last"), F.max("finished").alias("finished")).first()
        return None if found["last"] is None else (found["after"], found["last"], found["finished"])

    def last_id(self) -> int:
        """The highest id given so far (0 for none)."""
        return self.entries().agg(F.max("last")).first()[0] or 0

    def note(self, name: str, after: int, last: int, finished: bool) -> None:
        self.spark.createDataFrame([(name, after, last, finished)], ENTRY).coalesce(1).write.mode("append").parquet(self.path)

    def append(self, name: str, rows: DataFrame, after: int, last: int) -> None:
        """Append ``rows`` (stored, with ids from ``after + 1`` to ``last``); a first attempt notes them before."""
        if self.find(name) is None:
            self.note(name, after, last, False)
        else:  # an earlier attempt stopped: add only what it left out, looking at the rows' own days
            span = rows.agg(F.min(F.to_date("dt")).alias("first"), F.max(F.to_date("dt")).alias("last")).first()
            present = read_ledger_by_day(self.spark, self.ledger_path).where(
                F.col("day").between(F.lit(span["first"]), F.lit(span["last"]))
                & F.col("id_operation").between(after + 1, last)).select("id_operation")
            rows = rows.join(present, "id_operation", "left_anti")
        append_to_ledger(rows.select(*OPERATION_COLUMNS), self.ledger_path)
        self.note(name, after, last, True)
