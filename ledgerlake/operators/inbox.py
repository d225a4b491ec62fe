"""Incoming operations received as text: defaults, validation and typing.

Every field is trimmed of surrounding white space before it is checked.
The acceptance rules:

* ``dt``: NULL takes ``received_at``; otherwise a real time written
  ``YYYY-MM-DD HH:MM:SS``.
* ``id_user``: digits only, 1 to 2^63-1, and a known user.
* ``id_type_oper``: digits only, 0 to 65535, and a known type.
* ``move``: an optional minus and digits, -128 to 127.
* ``amount_oper``: an optional minus, 1 to 14 digits, optionally a point and
  1 to 5 digits.
* any other NULL fails.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import trimmed
from ledgerlake.operators.quality import violations

FIELDS = ["dt", "id_user", "id_type_oper", "move", "amount_oper"]
MAX_BIGINT = Decimal(2**63 - 1)


def fill_inbox_defaults(inbox: DataFrame) -> DataFrame:
    """A missing ``dt`` takes ``received_at`` written ``YYYY-MM-DD HH:MM:SS``;
    ``dt_defaulted`` marks those rows.  All other values stay as received."""
    return inbox.select(
        "received_at",
        F.coalesce(F.col("dt"), F.substring(F.col("received_at").cast("string"), 1, 19)).alias("dt"),
        "id_user", "id_type_oper", "move", "amount_oper",
        F.col("dt").isNull().alias("dt_defaulted"))


def _integer(text: Column, pattern: str, lo: int | Decimal, hi: int | Decimal) -> tuple[Column, Column]:
    """(parsed value as decimal(20,0) or NULL, ok flag) for an integer field."""
    shaped = text.rlike(pattern)
    value = F.when(shaped, text.try_cast("decimal(20,0)"))
    ok = shaped & value.isNotNull() & (value >= F.lit(lo)) & (value <= F.lit(hi))
    return F.when(ok, value), F.coalesce(ok, F.lit(False))


def parse_inbox(inbox: DataFrame, users: DataFrame, types: DataFrame) -> DataFrame:
    """Typed candidate rows with ``failed``: the names of the fields that break a rule.

    Known users and types are looked up with left joins on the parsed ids.
    """
    t = {c: trimmed(F.col(c)) for c in FIELDS}
    dt_shaped = t["dt"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    dt_value = F.when(F.col("dt").isNull(), F.col("received_at")).otherwise(
        F.when(dt_shaped, t["dt"].try_cast("timestamp_ntz")))
    user, user_ok = _integer(t["id_user"], r"^[0-9]+$", 1, MAX_BIGINT)
    typ, type_ok = _integer(t["id_type_oper"], r"^[0-9]+$", 0, 65535)
    move, move_ok = _integer(t["move"], r"^-?[0-9]+$", -128, 127)
    amount_shaped = t["amount_oper"].rlike(r"^-?[0-9]{1,14}(\.[0-9]{1,5})?$")
    amount = F.when(amount_shaped, t["amount_oper"].try_cast("decimal(19,5)"))
    parsed = inbox.select(
        "*",
        dt_value.alias("p_dt"),
        user.cast("bigint").alias("p_id_user"),
        typ.cast("int").alias("p_id_type_oper"),
        move.cast("tinyint").alias("p_move"),
        amount.alias("p_amount_oper"),
        user_ok.alias("user_ok"), type_ok.alias("type_ok"), move_ok.alias("move_ok"))
    known_users = users.select(F.col("id_user").alias("p_id_user"), F.lit(True).alias("user_known"))
    known_types = types.select(F.col("id_type_oper").alias("p_id_type_oper"),
                               F.lit(True).alias("type_known"))
    joined = (parsed.join(known_users, "p_id_user", "left")
              .join(known_types, "p_id_type_oper", "left"))
    checks = [
        ("dt", F.col("p_dt").isNull()),
        ("id_user", ~F.col("user_ok") | F.col("user_known").isNull()),
        ("id_type_oper", ~F.col("type_ok") | F.col("type_known").isNull()),
        ("move", ~F.col("move_ok")),
        ("amount_oper", F.col("p_amount_oper").isNull()),
    ]
    return joined.withColumn("failed", violations(checks))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Rows passing every check, typed as ledger columns (without ``id_operation``)."""
    return parsed.where(F.size("failed") == 0).select(
        "received_at", F.col("p_dt").alias("dt"), F.col("p_id_user").alias("id_user"),
        F.col("p_id_type_oper").alias("id_type_oper"), F.col("p_move").alias("move"),
        F.col("p_amount_oper").alias("amount_oper"))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows failing a check, as received, with the failed field names."""
    return parsed.where(F.size("failed") > 0).select("received_at", *FIELDS, "failed")
