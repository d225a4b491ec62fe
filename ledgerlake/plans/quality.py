"""Data-quality jobs: schema rules, orphans, duplicates, payloads, name collisions and
the deduplicated ledger with the turnover report over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.dedup import deduplicate_operations
from ledgerlake.operators.filters import filter_period
from ledgerlake.operators.quality import (audit_duplicate_keys, audit_foreign_keys,
                                          dimension_name_collisions, split_valid_operations,
                                          validate_dimensions, validate_log_json)
from ledgerlake.plans.params import DEFAULT_END, DEFAULT_START
from ledgerlake.plans.reports import turnover_report
from ledgerlake.session import new_run_dir
from ledgerlake.sources.ledger_store import read_ledger_by_day, write_ledger_by_day
from ledgerlake.sources.tables import Ledger, load_tables, read_table, spread


def validate_operations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid and offending ledger rows apart, and name what the offending ones break."""
    root = new_run_dir(spark, "validated")
    valid, offending = split_valid_operations(read_table(spark, tables_dir, "operations"))
    valid.write.parquet(f"{root}/valid")
    offending.write.parquet(f"{root}/quarantine")
    return spark.read.schema(offending.schema).parquet(f"{root}/quarantine").select("id_operation", "violations")


def validate_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_dimensions(load_tables(spark, tables_dir))


def audit_foreign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_foreign_keys(load_tables(spark, tables_dir))


def audit_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_duplicate_keys(load_tables(spark, tables_dir))


def validate_log_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_log_json(spread(read_table(spark, tables_dir, "log_check_user")))


def dimension_name_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_name_collisions(load_tables(spark, tables_dir))


def deduplicate_operations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id with identical copies; rows of conflicting ids go to quarantine."""
    clean, quarantined = deduplicate_operations(read_table(spark, tables_dir, "operations"), pin=True)
    quarantined.write.parquet(new_run_dir(spark, "dedup-quarantine") + "/rows")
    return clean


def turnover_report_deduplicated(ledger: Ledger, start, end) -> DataFrame:
    """The turnover report over the ledger after exact replays are removed and
    conflicting ids are set aside.  All copies of an id count, also those outside the
    period, but only ids with a row inside it are compared."""
    inside = filter_period(ledger.operations, start, end).select("id_operation").distinct()
    clean, _ = deduplicate_operations(ledger.operations.join(inside, "id_operation", "left_semi"))
    return turnover_report(ledger.with_operations(clean), start, end)


def turnover_report_deduplicated_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                                     end=DEFAULT_END) -> DataFrame:
    return turnover_report_deduplicated(load_tables(spark, tables_dir), start, end)


def write_ledger_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ledger stored by day, ordered by user and time, and read it back."""
    path = new_run_dir(spark, "ledger") + "/operations"
    write_ledger_by_day(read_table(spark, tables_dir, "operations"), path)
    return read_ledger_by_day(spark, path)
