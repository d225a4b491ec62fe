"""Typed scans of the ledger tables.

Every table is read with its declared schema, so a file written with other
column types fails on read instead of silently changing arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import SCHEMAS

# Dimensions keyed by 16-bit ids hold at most this many rows when their keys
# are unique; a size check against it decides whether they are broadcast.
SMALL_DIMENSION_ROWS = 65536
# ... and at most this many bytes of row data, names included.
SMALL_DIMENSION_BYTES = 64 * 1024 * 1024


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<tables_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the available cores when a scan yields fewer partitions than that.

    A table stored as a few large row groups scans in a few tasks, and every
    row-level step after the scan (decimal valuation, Python checks) would run
    in those tasks too.  A large table already scans in many partitions and is
    returned unchanged, so this never adds a shuffle at scale.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df


def checked_broadcast(*dfs: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS,
                      max_bytes: int = SMALL_DIMENSION_BYTES) -> list[DataFrame]:
    """Mark each table for broadcast only after checking its size.

    One job reads at most ``max_rows + 1`` rows of every table and sums their
    size as JSON text; a table is broadcast only when it has at most
    ``max_rows`` rows and ``max_bytes`` bytes.  A larger table is left to the
    planner (and adaptive execution) to join by shuffle.
    """
    if not dfs:
        return []
    probes = [df.limit(max_rows + 1).select(
        F.lit(i).alias("table"),
        F.octet_length(F.to_json(F.struct(*df.columns))).alias("bytes")) for i, df in enumerate(dfs)]
    union = probes[0]
    for probe in probes[1:]:
        union = union.unionAll(probe)
    sizes = {r["table"]: (r["n"], r["b"] or 0) for r in
             union.groupBy("table").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b")).collect()}
    small = lambda i: sizes.get(i, (0, 0))[0] <= max_rows and sizes.get(i, (0, 0))[1] <= max_bytes
    return [F.broadcast(df) if small(i) else df for i, df in enumerate(dfs)]


@dataclass
class Ledger:
    """The five ledger tables as DataFrames.

    ``currencies``, ``countries`` and ``type_opers`` are size-checked and
    marked for broadcast on first use; ``users`` grows with the data and is
    never forced into a broadcast.
    """

    operations: DataFrame
    users: DataFrame
    currencies: DataFrame
    countries: DataFrame
    type_opers: DataFrame
    _checked: bool = False

    def dimensions(self) -> "Ledger":
        if not self._checked:
            self.currencies, self.countries, self.type_opers = checked_broadcast(
                self.currencies, self.countries, self.type_opers)
            self._checked = True
        return self

    def with_operations(self, operations: DataFrame) -> "Ledger":
        return Ledger(operations, self.users, self.currencies, self.countries,
                      self.type_opers, self._checked)


def apply_defaults(df: DataFrame, schema, now=None, time_column: str = "dt") -> DataFrame:
    """Conform incoming rows to a table's schema on ingest.

    Columns the sender omitted are added as typed NULLs, a NULL ``time_column``
    takes ``now`` (default: the current timestamp), and every column is cast
    to its declared type, in declared order.
    """
    from ledgerlake.functions.periods import ts_lit
    cols = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        if field.name == time_column:
            value = F.coalesce(value.cast(field.dataType),
                               F.localtimestamp() if now is None else ts_lit(now))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_tables(spark: SparkSession, tables_dir: str, users_table: str | None = None) -> Ledger:
    """Typed scan of the ledger and its four dimensions.

    ``users_table`` names a catalogue table written by :func:`write_users_bucketed` to use
    instead of the ``users`` file.
    """
    ledger = Ledger(*(read_table(spark, tables_dir, n)
                      for n in ("operations", "users", "currencies", "countries", "type_opers")))
    if users_table:
        ledger.users = spark.table(users_table).select(*SCHEMAS["users"].fieldNames())
    return ledger


def write_users_bucketed(users: DataFrame, table: str, buckets: int) -> None:
    """Store accounts bucketed and sorted by ``id_user``.

    ``users`` grows with the data and is too large to broadcast at scale.  Stored in
    buckets, its join needs no shuffle of its own: the planner shuffles only the other
    side (the per-account partial sums, already aggregated) into the same buckets.
    """
    (users.select(*SCHEMAS["users"].fieldNames())
     .write.bucketBy(int(buckets), "id_user").sortBy("id_user").saveAsTable(table))


def with_day(operations: DataFrame) -> DataFrame:
    """Add ``day``, the calendar date written in ``dt`` (no time-zone shift; null for null dt)."""
    return operations.withColumn("day", F.to_date("dt"))


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with its declared types plus the ``day`` column used for pruning."""
    return with_day(read_table(spark, tables_dir, "operations"))
