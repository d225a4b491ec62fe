"""The daily summary and turnover at the exchange rates of each day.

A summary valued at current rates changes with them when a day is summarised again.  Here every day
keeps the rate that was in force on it, however late it is summarised.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import to_base
from ledgerlake.operators.enrich import attach_accounts
from ledgerlake.operators.measures import ledger_partials, sum_measures, value_amounts
from ledgerlake.operators.rates import with_day_rate
from ledgerlake.plans.params import DEFAULT_TODAY
from ledgerlake.plans.summary import consolidate_daily, new_summary
from ledgerlake.sources.schemas import MEASURE_TYPE
from ledgerlake.sources.summary_store import KEY, DailySummary
from ledgerlake.sources.tables import Ledger, load_tables, read_table


def totals_at_day_rates(rates: DataFrame) -> Callable[[Ledger, DataFrame], DataFrame]:
    """The function that computes a summary's rows with each day valued at its own rates.

    Amounts are summed per currency before they are valued, so only a few rows per day look up a rate.
    """
    def totals(ledger: Ledger, ops: DataFrame) -> DataFrame:
        partials = ledger_partials(ops.where(F.col("dt").isNotNull()), [F.to_date("dt").alias("report_date")])
        sums = (attach_accounts(partials, ledger).groupBy(*KEY, "id_currency", "comission", "move")
                .agg(F.sum("amount").alias("amount")))
        return sum_measures(value_amounts(with_day_rate(sums, rates, name="base_rate")), KEY)

    return totals


def consolidate_at_day_rates(ledger: Ledger, rates: DataFrame, summary: DailySummary, today=DEFAULT_TODAY) -> DataFrame:
    """Summarise every closed day after the last summarised one at that day's rates; the rows written.

    To summarise days again, pass ``totals_at_day_rates(rates)`` to :func:`~ledgerlake.plans.summary.restate_days`.
    """
    return consolidate_daily(ledger, summary, today, totals_at_day_rates(rates))


def consolidate_at_day_rates_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """First run of the consolidation at day rates on an empty summary."""
    return consolidate_at_day_rates(load_tables(spark, tables_dir), read_table(spark, tables_dir, "currency_rates"),
                                    new_summary(spark), today)


def exchange_rate_effect(ledger: Ledger, rates: DataFrame) -> DataFrame:
    """Per day and currency the turnover at that day's rate and at the current one, and the difference.

    A missing rate values the turnover at zero but leaves ``rate_effect`` NULL, as the change is not known.
    """
    daily = (ledger.operations.where(F.col("dt").isNotNull())
             .groupBy(F.to_date("dt").alias("report_date"), "id_user").agg(F.sum("amount_oper").alias("amount")))
    sums = (attach_accounts(daily, ledger, country=False, type_=False)
            .groupBy("report_date", "id_currency", F.col("base_rate").alias("current_rate"))
            .agg(F.sum("amount").cast("decimal(38,5)").alias("own_turnover")))
    valued = with_day_rate(sums, rates).withColumns(
        {f"{when}_turnover": to_base("own_turnover", f"{when}_rate").cast(MEASURE_TYPE) for when in ("day", "current")})
    known = F.col("day_rate").isNotNull() & F.col("current_rate").isNotNull()
    effect = F.when(known, (F.col("current_turnover") - F.col("day_turnover")).cast(MEASURE_TYPE))
    return valued.select("report_date", "id_currency", "own_turnover", "day_rate", "current_rate", "day_turnover",
                         "current_turnover", effect.alias("rate_effect"))


def exchange_rate_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exchange_rate_effect(load_tables(spark, tables_dir), read_table(spark, tables_dir, "currency_rates"))
