"""Data-quality audits: schema rules, orphans, duplicate keys, JSON payloads and
colliding display names.  Each audit returns only the offending rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import json_document_ok, normalized_name
from ledgerlake.session import pinned
from ledgerlake.sources.tables import Ledger

MAX_U16 = 65535
MAX_U32 = 4294967295


def violations(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in the given order, each once."""
    names = F.array(*[F.when(failed, F.lit(name)) for name, failed in checks])
    return F.array_distinct(F.array_compact(names))


def _outside(c: str, lo: int, hi: int) -> Column:
    return F.col(c).isNull() | (F.col(c) < lo) | (F.col(c) > hi)


def operation_checks() -> list[tuple[str, Column]]:
    """The source schema's NOT NULL and unsigned-range rules for ledger rows, in schema order."""
    return [
        ("id_operation", F.col("id_operation") < 0),
        ("dt", F.col("dt").isNull()),
        ("id_user", _outside("id_user", 0, MAX_U32)),
        ("id_type_oper", _outside("id_type_oper", 0, MAX_U16)),
        ("move", F.col("move").isNull()),
        ("amount_oper", F.col("amount_oper").isNull()),
    ]


def split_valid_operations(ops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, offending rows with their ``violations``).

    Odd moves and negative amounts are not violations; a failed column is
    named once even when it breaks two rules.
    """
    tagged = ops.withColumn("violations", violations(operation_checks()))
    return (tagged.where(F.size("violations") == 0).drop("violations"),
            tagged.where(F.size("violations") > 0))


def validate_operations(ops: DataFrame) -> DataFrame:
    """Offending ledger rows as (id_operation, violations)."""
    return split_valid_operations(ops)[1].select("id_operation", "violations")


def validate_dimensions(ledger: Ledger) -> DataFrame:
    """Dimension rows breaking the source schema's length and range limits:
    one row per (table_name, id, column_name)."""
    specs = [
        ("countries", ledger.countries, "id_country",
         [("id_country", _outside("id_country", 0, MAX_U16)),
          ("name_country", F.char_length("name_country") > 50)]),
        ("currencies", ledger.currencies, "id_currency",
         [("id_currency", _outside("id_currency", 0, MAX_U16)),
          ("name_currency", F.char_length("name_currency") > 255)]),
        ("type_opers", ledger.type_opers, "id_type_oper",
         [("id_type_oper", _outside("id_type_oper", 0, MAX_U16)),
          ("name_oper", F.char_length("name_oper") > 255)]),
        ("users", ledger.users, "id_user",
         [("id_user", _outside("id_user", 0, MAX_U32)),
          ("id_currency", _outside("id_currency", 0, MAX_U16)),
          ("id_country", _outside("id_country", 0, MAX_U16))]),
    ]
    out = None
    for table, df, key, checks in specs:
        part = (df.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("id"),
                          F.explode(violations(checks)).alias("column_name")))
        out = part if out is None else out.unionByName(part)
    return out


def audit_foreign_keys(ledger: Ledger, summary: DataFrame | None = None) -> DataFrame:
    """References to missing rows: one row per (relation, missing_id) with the number of
    referencing rows.  Referencing rows are counted per id before the anti-join, so a
    heavily used id costs one row in the shuffle.  With a stored daily ``summary`` its
    country and type references are audited too."""
    t = ledger
    specs = [
        ("operations.id_user", t.operations, "id_user", t.users, "id_user"),
        ("operations.id_type_oper", t.operations, "id_type_oper", t.type_opers, "id_type_oper"),
        ("users.id_country", t.users, "id_country", t.countries, "id_country"),
        ("users.id_currency", t.users, "id_currency", t.currencies, "id_currency"),
    ]
    out = orphans(specs)
    return out if summary is None else out.unionByName(audit_summary_keys(summary, t.countries, t.type_opers))


def audit_summary_keys(summary: DataFrame, countries: DataFrame, types: DataFrame) -> DataFrame:
    """Country and type ids of a stored daily summary that no longer exist, with the summary rows using each."""
    return orphans([("summary.id_country", summary, "id_country", countries, "id_country"),
                    ("summary.id_type_oper", summary, "id_type_oper", types, "id_type_oper")])


def orphans(specs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Ids that a child column uses and the parent column lacks, for each (relation, child, column, parent, column)."""
    out = None
    for relation, child, fk, parent, pk in specs:
        used = (child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).cast("bigint").alias("missing_id"))
                .agg(F.count(F.lit(1)).alias("rows")))
        keys = parent.select(F.col(pk).cast("bigint").alias("missing_id"))
        part = (used.join(keys, "missing_id", "left_anti")
                .select(F.lit(relation).alias("relation"), "missing_id", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def audit_unique_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values occurring in two or more rows, with copies and distinct whole rows
    (NULL equal to NULL).  Only the key column is shuffled to find repeats."""
    # the repeated keys are few; pinning them keeps the key shuffle from running twice
    repeated = pinned(df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    distinct_rows = (df.join(repeated.select(key), key, "left_semi").distinct()
                     .groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows")))
    return (repeated.join(distinct_rows, key)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                    "copies", "distinct_rows"))


def audit_duplicate_keys(ledger: Ledger) -> DataFrame:
    """Repeated values of every key the source declares unique."""
    specs = [("operations", ledger.operations, "id_operation"),
             ("users", ledger.users, "id_user"),
             ("countries", ledger.countries, "id_country"),
             ("currencies", ledger.currencies, "id_currency"),
             ("type_opers", ledger.type_opers, "id_type_oper")]
    out = None
    for table, df, key in specs:
        part = audit_unique_key(df, table, key)
        out = part if out is None else out.unionByName(part)
    return out


def validate_log_json(log: DataFrame, columns=("incoming_params", "other_params")) -> DataFrame:
    """One row per (log row, payload column) whose text is not exactly one well-formed JSON
    document without repeated keys; NULL payloads are fine."""
    failed = F.array(*[F.when(~json_document_ok(F.col(c)), F.lit(c)) for c in columns])
    return (log.select("dt", "id_user", "id_action", F.explode(F.array_compact(failed))
                       .alias("column_name")))


def dimension_name_collisions(ledger: Ledger) -> DataFrame:
    """Country and type ids whose names collide after NFKC, case folding and trimming,
    which would merge them in name-grouped reports."""
    parts = []
    for table, df, key, name in (("countries", ledger.countries, "id_country", "name_country"),
                                 ("type_opers", ledger.type_opers, "id_type_oper", "name_oper")):
        parts.append(df.where(F.col(name).isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(key).cast("int").alias("id"),
            normalized_name(F.col(name)).alias("normalized_name")))
    names = parts[0].unionByName(parts[1])
    shared = (names.groupBy("table_name", "normalized_name")
              .agg(F.count_distinct("id").alias("ids")).where(F.col("ids") > 1))
    return names.join(shared.select("table_name", "normalized_name"),
                      ["table_name", "normalized_name"]).select("table_name", "id", "normalized_name")
