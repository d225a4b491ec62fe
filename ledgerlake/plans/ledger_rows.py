"""Row-level views of the ledger: period filters, the raw edges and pending rows of the
daily summary, and per-operation valuation in the base currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import (apply_fraction, base_amount, fee_rate, keep_rate,
                                        split_by_move)
from ledgerlake.functions.periods import day_offset
from ledgerlake.operators.enrich import (attach_accounts, enrich_operations, enrich_user_operations,
                                         with_hashed_accounts)
from ledgerlake.operators.filters import (filter_edges, filter_pending_days, filter_period,
                                          filter_user_period)
from ledgerlake.plans.params import DEFAULT_END, DEFAULT_START, DEFAULT_TODAY, DEFAULT_USER
from ledgerlake.sources.schemas import MEASURE_TYPE
from ledgerlake.sources.tables import Ledger, load_ledger, load_tables, read_table, spread
import datetime as _dt


def load_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with its declared types plus its calendar ``day``."""
    return load_ledger(spark, tables_dir)


def operations_in_period_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                             end=DEFAULT_END) -> DataFrame:
    return filter_period(read_table(spark, tables_dir, "operations"), start, end)


def user_operations_in_period_job(spark: SparkSession, tables_dir: str,
                                  user_id: int = DEFAULT_USER, start=DEFAULT_START,
                                  end=DEFAULT_END) -> DataFrame:
    return filter_user_period(read_table(spark, tables_dir, "operations"), user_id, start, end)


def user_operation_details_job(spark: SparkSession, tables_dir: str, user=DEFAULT_USER, start=DEFAULT_START,
                               end=DEFAULT_END, today=DEFAULT_TODAY) -> DataFrame:
    """One account's operations of a period with its currency, the type's name and fee, and their age in days
    (0 for today), as its holder asks for them."""
    ledger = load_tables(spark, tables_dir)
    rows = enrich_user_operations(ledger, user, filter_period(ledger.operations, start, end))
    return rows.select("id_operation", "dt", "name_oper", "move", "amount_oper", "id_currency", "base_rate", "comission",
                       (-day_offset("dt", today)).alias("days_ago"))


def raw_edge_operations_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                            end=DEFAULT_END, lo=_dt.date(2026, 10, 6),
                            hi=_dt.date(2026, 10, 20)) -> DataFrame:
    """Rows in the period whose day lies outside the summarised days ``[lo, hi)``."""
    return filter_edges(read_table(spark, tables_dir, "operations"), start, end, lo, hi)


def pending_operations_job(spark: SparkSession, tables_dir: str,
                           mark=_dt.date(2026, 10, 31), today=DEFAULT_TODAY) -> DataFrame:
    """Rows the next consolidation must summarise: after ``mark`` and before ``today``."""
    return filter_pending_days(read_table(spark, tables_dir, "operations"), mark, today)


def enrich_operations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = load_tables(spark, tables_dir)
    return enrich_operations(ledger, spread(ledger.operations))


def operations_in_base_currency(ledger: Ledger) -> DataFrame:
    """Each operation valued at its user's currency rate: ``base_amount`` decimal(35,10)."""
    df = attach_accounts(spread(ledger.operations), with_hashed_accounts(ledger), country=False, type_=False)
    return df.select("id_operation", "id_currency", "amount_oper", "base_rate",
                     base_amount("amount_oper", "base_rate").alias("base_amount"))


def operations_in_base_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations_in_base_currency(load_tables(spark, tables_dir))


def commission_split(ledger: Ledger) -> DataFrame:
    """Each operation split into commission and net, in own and base currency, exactly."""
    df = attach_accounts(spread(ledger.operations), with_hashed_accounts(ledger), country=False)
    fee, keep = fee_rate(), keep_rate()
    base = base_amount("amount_oper", "base_rate")
    return df.select(
        "id_operation",
        (F.col("amount_oper") * fee).cast(MEASURE_TYPE).alias("own_commission"),
        (F.col("amount_oper") * keep).cast(MEASURE_TYPE).alias("own_net"),
        base.cast(MEASURE_TYPE).alias("base_gross"),
        apply_fraction(base, fee).alias("base_commission"),
        apply_fraction(base, keep).alias("base_net"))


def commission_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commission_split(load_tables(spark, tables_dir))


def debit_credit_split(ledger: Ledger) -> DataFrame:
    """Each operation's base value routed to ``debit`` (move -1) or ``credit`` (move 1)."""
    df = attach_accounts(spread(ledger.operations), with_hashed_accounts(ledger), country=False, type_=False)
    gross = base_amount("amount_oper", "base_rate").cast(MEASURE_TYPE)
    debit, credit = split_by_move(gross)
    return df.select("id_operation", "move", gross.alias("base_gross"),
                     debit.alias("debit"), credit.alias("credit"))


def debit_credit_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return debit_credit_split(load_tables(spark, tables_dir))

