"""Lookups of single operations and types in the stored ledger, for disputes and audits."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir
from ledgerlake.sources.ledger_store import read_ledger_by_day, write_ledger_by_day
from ledgerlake.sources.schemas import OPERATION_COLUMNS
from ledgerlake.sources.tables import read_table

LOOKUP_COLUMNS = ("id_operation", "id_type_oper")
DEFAULT_LOOKUPS = (("id_operation", 1), ("id_operation", 1024), ("id_operation", 5999), ("id_operation", 99999999),
                   ("id_type_oper", 13))


def find_operations(operations: DataFrame, lookups: Iterable[tuple[str, int]]) -> DataFrame:
    """Every stored copy of the operations that a lookup, a column and a value, names.

    Rows come with their lookup as ``lookup_column`` and ``lookup_value``; one that several lookups name
    appears under each.  The values are stated one by one, so that the scan can skip every stored part
    that holds none of them.
    """
    found = None
    for column in LOOKUP_COLUMNS:
        values = sorted({value for name, value in lookups if name == column})
        named = reduce(or_, [F.col(column) == value for value in values], F.lit(False))
        rows = operations.where(named).select(F.lit(column).alias("lookup_column"), F.col(column).cast("bigint").alias("lookup_value"),
                                              *OPERATION_COLUMNS)
        found = rows if found is None else found.unionAll(rows)
    unknown = {name for name, _ in lookups} - set(LOOKUP_COLUMNS)
    if unknown:
        raise ValueError(f"no lookups by {', '.join(sorted(unknown))}")
    return found


def find_operations_job(spark: SparkSession, tables_dir: str, lookups=DEFAULT_LOOKUPS) -> DataFrame:
    """Lay the ledger out by day and look operations up in it."""
    path = f"{new_run_dir(spark, 'lookups')}/ledger"
    write_ledger_by_day(read_table(spark, tables_dir, "operations"), path)
    return find_operations(read_ledger_by_day(spark, path), lookups)
