"""Corrections to closed days, stored apart from the daily summary.

Every posting has a name and a folder of its own, which a second attempt at it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import DAILY_SUMMARY
from ledgerlake.sources.summary_store import COLUMNS


class CorrectionStore:
    """Handle on a table of corrections with the summary's columns, stored by ``posting``."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table

    @classmethod
    def create(cls, spark: SparkSession, table: str) -> CorrectionStore:
        """Create the table if it does not exist."""
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DAILY_SUMMARY.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, posting string) USING parquet "
                  "OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY (posting)")
        return cls(spark, table)

    def post(self, rows: DataFrame, posting: str) -> DataFrame:
        """Store ``rows`` as the posting's corrections and return them as stored."""
        (rows.select(*COLUMNS, F.lit(posting).alias("posting")).repartitionByRange("report_date")
         .write.insertInto(self.table, overwrite=True))
        return self.spark.table(self.table).where(F.col("posting") == posting).select(*COLUMNS)

    def read(self) -> DataFrame:
        """All corrections; a day and key may have one in every posting."""
        return self.spark.table(self.table).select(*COLUMNS)
