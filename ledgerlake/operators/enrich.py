"""Joins of operations to their user, currency, country and type.

All joins are inner equi-joins: an operation whose user, currency, country or
type is missing (or whose key is NULL) drops out, as in the source reports.
The three 16-bit-keyed dimensions are size-checked and broadcast; ``users``
grows with the data, so its join is left to the planner: adaptive execution
broadcasts it when the runtime size is small and otherwise sort-merges with
skew splitting for the busiest accounts.  Joins of single operations hash the
accounts instead (:func:`with_hashed_accounts`).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerlake.sources.tables import Ledger

# The planner broadcasts up to 10 MB unless told otherwise; an account takes 16 bytes.
BROADCAST_ACCOUNTS = 500_000


def with_hashed_accounts(ledger: Ledger) -> Ledger:
    """The ledger for joins of single operations with ``users``.

    More accounts than the planner broadcasts are hashed within each partition of the join, and the
    operations stream past them.  A sort-merge join would hold a partition's operations in memory to
    sort them, those of the busiest account all in one task.
    """
    if ledger.users.count() <= BROADCAST_ACCOUNTS:
        return ledger
    return replace(ledger, users=ledger.users.hint("shuffle_hash"))


def enrich_operations(ledger: Ledger, ops: DataFrame | None = None) -> DataFrame:
    """Each operation with its user's currency and rate, its country and its type with fee."""
    t = with_hashed_accounts(ledger.dimensions())
    ops = t.operations if ops is None else ops
    return (ops.join(t.users, "id_user")
            .join(t.currencies.select("id_currency", "base_rate"), "id_currency")
            .join(t.countries, "id_country")
            .join(t.type_opers, "id_type_oper")
            .select("id_operation", "dt", "id_user", "id_type_oper", "move", "amount_oper",
                    "id_currency", "base_rate", "id_country", "name_country", "name_oper",
                    "comission"))


def enrich_user_operations(ledger: Ledger, user_id: int, ops: DataFrame | None = None) -> DataFrame:
    """One user's operations with the account's currency and rate and the type with fee
    (no country).  ``users`` is filtered to the one account before the join."""
    from pyspark.sql import functions as F
    t = ledger.dimensions()
    ops = t.operations if ops is None else ops
    user = F.lit(int(user_id)).cast("bigint")
    account = t.users.where(F.col("id_user") == user)
    return (ops.where(F.col("id_user") == user).join(account, "id_user")
            .join(t.currencies.select("id_currency", "base_rate"), "id_currency")
            .join(t.type_opers, "id_type_oper"))


def attach_accounts(df: DataFrame, ledger: Ledger, *, country: bool = True,
                    type_: bool = True, currency_name: bool = False) -> DataFrame:
    """Join rows carrying ``id_user`` (and ``id_type_oper``) to the user's currency, country and type."""
    t = ledger.dimensions()
    cur_cols = ["id_currency", "base_rate"] + (["name_currency"] if currency_name else [])
    out = (df.join(t.users, "id_user")
           .join(t.currencies.select(*cur_cols), "id_currency"))
    if country:
        out = out.join(t.countries, "id_country")
    if type_:
        out = out.join(t.type_opers, "id_type_oper")
    return out


def lookup_operation_type(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Attach ``name_oper`` and ``comission``; rows of unknown types drop."""
    return df.join(ledger.dimensions().type_opers, "id_type_oper")


def enrich_summary(summary: DataFrame, ledger: Ledger) -> DataFrame:
    """Attach current country and type names to stored daily totals."""
    t = ledger.dimensions()
    return (summary.join(t.countries, "id_country")
            .join(t.type_opers.select("id_type_oper", "name_oper"), "id_type_oper"))
