"""The ledger laid out by calendar day for period and user lookups.

Rows are range-partitioned by ``(day, id_user, dt)`` and sorted the same
way inside each file, so a period query prunes whole days and a user lookup
skips row groups by their ``id_user`` statistics.  A lookup by operation id skips those whose Bloom filter
rules the id out, and one by type those whose dictionary lacks the type.  A busy account's day is
split over several files by the range bounds rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.schemas import OPERATIONS, OPERATION_COLUMNS

LAYOUT = ["day", "id_user", "dt"]
#: Bloom filters on the operation's id, sized to the number of ids, tell which files cannot hold it.
ID_FILTERS = {"parquet.bloom.filter.enabled#id_operation": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def clustered(ops: DataFrame) -> DataFrame:
    rows = ops.select(*OPERATION_COLUMNS).withColumn("day", F.to_date("dt"))
    return rows.repartitionByRange(*LAYOUT).sortWithinPartitions(*LAYOUT)


def write_ledger_by_day(ops: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ledger under ``path`` stored by day (NULL ``dt`` under a NULL day)."""
    clustered(ops).write.mode(mode).options(**ID_FILTERS).partitionBy("day").parquet(path)


def append_to_ledger(ops: DataFrame, path: str) -> None:
    """Append rows to a day-stored ledger without rewriting stored days."""
    write_ledger_by_day(ops, path, mode="append")


def read_ledger_by_day(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(OPERATIONS.fields + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(path)
