"""The daily summary: exact totals per (report_date, id_country, id_type_oper).

It is a managed table stored by ``report_date``.  A consolidation run records
the last day it summarised as a table property, and only after its write has
committed, so a run that fails half-way leaves the progress mark where it was
and the next run rewrites the same days.  Rows are shuffled by
``report_date`` before writing so each day lands in one file: a day holds at
most one row per (country, type), whatever the ledger's volume.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import as_date
from ledgerlake.session import new_run_dir
from ledgerlake.sources.catalog import drop_partitions, partition_days
from ledgerlake.sources.schemas import DAILY_SUMMARY

KEY = ["report_date", "id_country", "id_type_oper"]
PROGRESS_PROPERTY = "ledgerlake.summarised_through"
COLUMNS = [f.name for f in DAILY_SUMMARY.fields]
# Stored column order: the partition column goes last.
STORED_COLUMNS = COLUMNS[1:] + ["report_date"]


class DailySummary:
    """Handle on a stored daily summary table, which also keeps its own progress mark."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table

    # ------------------------------------------------------------------ lifecycle
    @classmethod
    def create(cls, spark: SparkSession, table: str) -> "DailySummary":
        """Create the summary table if it does not exist."""
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                         for f in DAILY_SUMMARY.fields if f.name != "report_date")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}, report_date date) "
                  f"USING parquet OPTIONS ('partitionOverwriteMode' 'dynamic') "
                  f"PARTITIONED BY (report_date) "
                  f"TBLPROPERTIES ('{PROGRESS_PROPERTY}' = '')")
        return cls(spark, table)

    # ------------------------------------------------------------------ reads
    def read(self) -> DataFrame:
        """All stored rows in the canonical column order."""
        return self.spark.table(self.table).select(*COLUMNS)

    def scan(self, first_day, last_day) -> DataFrame:
        """Stored rows with ``first_day <= report_date <= last_day`` (partition-pruned)."""
        return self.read().where(F.col("report_date").between(as_date(first_day), as_date(last_day)))

    def stored_days(self) -> list[_dt.date]:
        return sorted(d for d in partition_days(self.spark, self.table, "report_date") if d)

    def summarised_through(self) -> _dt.date | None:
        """The last day a committed consolidation run covered, or None before the first run.

        A summary created elsewhere (without the progress property) falls back
        to its latest stored day.
        """
        props = {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.table}").collect()}
        if PROGRESS_PROPERTY in props:
            value = props[PROGRESS_PROPERTY]
            return _dt.date.fromisoformat(value) if value else None
        days = self.stored_days()
        return days[-1] if days else None

    def record_progress(self, day: _dt.date) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} SET TBLPROPERTIES "
                       f"('{PROGRESS_PROPERTY}' = '{day.isoformat()}')")

    # ------------------------------------------------------------------ writes
    def _overwrites_by_day(self) -> bool:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").collect()
        storage = " ".join(str(r[1]) for r in details if r[0] == "Storage Properties")
        return "partitionoverwritemode=dynamic" in storage.lower()

    def write_days(self, rows: DataFrame) -> None:
        """Replace every day present in ``rows`` with ``rows``; other days stay untouched.

        The table is created with ``partitionOverwriteMode=dynamic`` among its options, so
        an overwriting insert replaces only the days it writes, whatever the session's
        setting.  A table without that option is refused rather than overwritten whole.
        """
        if not self._overwrites_by_day():
            raise RuntimeError(f"{self.table} lacks the partitionOverwriteMode=dynamic option; "
                               "create it with DailySummary.create")
        (rows.select(*STORED_COLUMNS).repartition("report_date")
         .write.insertInto(self.table, overwrite=True))

    def _stage(self, rows: DataFrame, label: str) -> DataFrame:
        """Write ``rows`` to a fresh folder under the checkpoint root and read them back.

        Staging cuts the lineage, so a later overwrite never reads the table it
        replaces, and the staged days can be listed cheaply.
        """
        path = new_run_dir(self.spark, label) + "/rows"
        rows.select(*COLUMNS).repartition("report_date").write.partitionBy("report_date").parquet(path)
        return self.spark.read.schema(DAILY_SUMMARY).parquet(path).select(*COLUMNS)

    def upsert(self, rows: DataFrame) -> None:
        """Merge ``rows`` in by key: their keys replace stored ones, other stored rows stay."""
        new = self._stage(rows, "summary-new")
        days = [r[0] for r in new.select("report_date").distinct().collect()]
        if not days:
            return
        kept = self.read().where(F.col("report_date").isin(days)).join(new, KEY, "left_anti")
        self.write_days(self._stage(kept.unionByName(new), "summary-merged"))

    def replace_days(self, rows: DataFrame, days: Iterable) -> None:
        """Make ``rows`` the whole content of ``days``: keys no longer produced disappear,
        and a listed day without rows is dropped."""
        days = {as_date(d) for d in days}
        new = self._stage(rows.where(F.col("report_date").isin(sorted(days))), "summary-restate")
        produced = {r[0] for r in new.select("report_date").distinct().collect()}
        if produced:
            self.write_days(new)
        drop_partitions(self.spark, self.table, "report_date", days - produced)

    def delete_days(self, days: Iterable) -> None:
        drop_partitions(self.spark, self.table, "report_date", {as_date(d) for d in days})
