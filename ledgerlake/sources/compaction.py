"""Merging the small files that frequent appends leave in a table stored by day.

A day is merged in two steps, and its rows are in the table exactly once at every moment.  They are
first copied into a work folder, and the catalogue points the day there.  Then the day's own folder is
rewritten, and the catalogue points back.  Wherever a run stops, the next one finds such a day and
finishes it.  Nothing else may write to the table meanwhile.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir

TARGET_BYTES = 128 * 1024 * 1024


@dataclass
class StoredDay:
    """A day's files in the catalogue's place for it; ``away`` while that is a work folder."""

    rows: int
    files: int
    size: int
    away: bool

    def wanted_files(self, target_bytes: int) -> int:
        return max(1, -(-self.size // target_bytes))

    def is_due(self, target_bytes: int) -> bool:
        return self.away or self.files > self.wanted_files(target_bytes)


def table_folder(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r[1] for r in rows if r[0] == "Location").rstrip("/")


def stored_files(spark: SparkSession, table: str, day: str = "day",
                 days: Iterable[_dt.date] | None = None) -> dict[_dt.date, StoredDay]:
    """Files of every day with rows, or of ``days``, counted from their footers; one row per day is collected."""
    rows = spark.table(table) if days is None else spark.table(table).where(F.col(day).isin(sorted(days)))
    file = F.col("_metadata")
    per_file = (rows.where(F.col(day).isNotNull())
                .groupBy(F.col(day).alias("day"), file["file_path"].alias("path"), file["file_size"].alias("size"))
                .agg(F.count(F.lit(1)).alias("rows")))
    home = F.lit(f"/{table_folder(spark, table).split(':', 1)[-1].lstrip('/')}/")
    per_day = per_file.groupBy("day").agg(F.sum("rows"), F.count("path"), F.sum("size"),
                                          F.bool_or(~F.contains(F.url_decode("path"), home)))
    return {row[0]: StoredDay(*row[1:]) for row in per_day.collect()}


def write_merged(rows: DataFrame, files: dict[_dt.date, int], folder: str, day: str, order: str) -> None:
    """Write each day into its number of files under ``folder``, sorted by ``order``; other days there stay."""
    first, total = {}, 0
    for key, count in sorted(files.items()):
        first[key], total = total, total + count
    table = lambda values: F.create_map(*[F.lit(x) for pair in sorted(values.items()) for x in pair])
    share = F.pmod(F.xxhash64(*rows.columns, F.monotonically_increasing_id()), table(files)[F.col(day)])
    (rows.withColumn("__file", (table(first)[F.col(day)] + share).cast("int"))
     .repartitionById(total, F.col("__file")).drop("__file").sortWithinPartitions(day, order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(folder))


def point_days(spark: SparkSession, table: str, days: Iterable[_dt.date], folder: str, day: str) -> None:
    """Tell the catalogue that the rows of ``days`` are under ``folder``."""
    for value in sorted(days):
        spark.sql(f"ALTER TABLE {table} PARTITION ({day} = DATE'{value}') SET LOCATION '{folder}/{day}={value}'")
    spark.catalog.refreshTable(table)


def merge_days(spark: SparkSession, table: str, stored: dict[_dt.date, StoredDay], target_bytes: int, day: str,
               order: str) -> None:
    """Rewrite the days of ``stored`` into as few files as the target size allows."""
    files = {key: value.wanted_files(target_bytes) for key, value in stored.items()}
    moving = {key: count for key, count in files.items() if not stored[key].away}
    if moving:
        work = f"{new_run_dir(spark, 'compaction')}/rows"
        write_merged(spark.table(table).where(F.col(day).isin(sorted(moving))), moving, work, day, order)
        point_days(spark, table, moving, work, day)
    home = table_folder(spark, table)
    write_merged(spark.table(table).where(F.col(day).isin(sorted(files))), files, home, day, order)
    point_days(spark, table, files, home, day)


def compact_days(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES, day: str = "day",
                 order: str = "dt") -> DataFrame:
    """Merge the files of every day that has more of them than ``target_bytes`` calls for.

    No row changes, other days are not rewritten, and a second run finds nothing to do.  One row per day
    with rows: ``day``, ``rows``, ``files_before`` and ``files_after``.
    """
    before = stored_files(spark, table, day)
    after, due = dict(before), {key: value for key, value in before.items() if value.is_due(target_bytes)}
    while due:  # again only if a day shrank so much in merging that it fits into fewer files
        merge_days(spark, table, due, target_bytes, day, order)
        after |= stored_files(spark, table, day, due)
        due = {key: after[key] for key in due if after[key].is_due(target_bytes)}
    return spark.createDataFrame([(key, after[key].rows, value.files, after[key].files) for key, value in sorted(before.items())],
                                 "day date, rows bigint, files_before bigint, files_after bigint")
