"""Text tables for export: fixed-decimal text, a numbered display order and a caption row.

Reports are small (one row per country and type at most), so the display
numbering runs as one window over the finished report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import fixed5


def number_rows(df: DataFrame, order: Sequence[Column], alias: str = "position") -> DataFrame:
    """Number the rows 1..n in display ``order``."""
    return df.withColumn(alias, F.row_number().over(Window.orderBy(*order)).cast("int"))


def as_text(df: DataFrame, columns: Sequence[str], decimals: Sequence[str] = ()) -> DataFrame:
    """``position`` plus ``columns`` as text; decimal columns with exactly five places."""
    return df.select("position", *[(fixed5(F.col(c)) if c in decimals else F.col(c).cast("string"))
                                   .alias(c) for c in columns])


def with_header_row(rows: DataFrame, captions: Sequence[str]) -> DataFrame:
    """Prepend the caption row at ``position`` 0 to a text table numbered from 1."""
    names = [c for c in rows.columns if c != "position"]
    spark = rows.sparkSession
    header = spark.createDataFrame([(0, *captions)], rows.select("position", *names).schema)
    return header.unionByName(rows.select("position", *names))


def write_text_table(table: DataFrame, path: str) -> None:
    """Write the table as one CSV file in ``position`` order, caption row first."""
    names = [c for c in table.columns if c != "position"]
    (table.orderBy("position").coalesce(1).select(*names)
     .write.option("header", "false").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
