"""Totals of whole months and years, stored beside the daily summary."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import DAILY_SUMMARY, MEASURES

PERIODS = ("month", "year")
COLUMNS = ["period", "period_start", "id_country", "id_type_oper", *MEASURES]


class PeriodTotals:
    """Handle on a table of totals per finished month and year, stored by period."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table

    @classmethod
    def create(cls, spark: SparkSession, table: str) -> PeriodTotals:
        """Create the table if it does not exist."""
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DAILY_SUMMARY.fields[1:])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, period string, period_start date) USING parquet "
                  "OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY (period, period_start)")
        return cls(spark, table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table).select(*COLUMNS)

    def scan(self, periods: Iterable[tuple[str, _dt.date]]) -> DataFrame:
        """The stored rows of the given (period, first day) only."""
        wanted = F.lit(False)
        for period in PERIODS:
            starts = sorted(start for name, start in periods if name == period)
            if starts:
                wanted = wanted | ((F.col("period") == period) & F.col("period_start").isin(starts))
        return self.read().where(wanted)

    def stored(self) -> set[tuple[str, _dt.date]]:
        """The (period, first day) that have rows, from the catalogue."""
        names = (row[0].split("/") for row in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect())
        return {(name.split("=")[1], _dt.date.fromisoformat(start.split("=")[1])) for name, start in names}

    def replace(self, rows: DataFrame, periods: Iterable[tuple[str, _dt.date]]) -> None:
        """Make ``rows`` the whole content of ``periods``; a listed period without rows is dropped."""
        produced = {tuple(r) for r in rows.select("period", "period_start").distinct().collect()}
        if produced:
            (rows.select(*COLUMNS[2:], "period", "period_start").repartition("period", "period_start")
             .write.insertInto(self.table, overwrite=True))
        for period, start in sorted((set(periods) - produced) & self.stored()):
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION (period = '{period}', period_start = DATE'{start}')")
