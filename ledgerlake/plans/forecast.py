"""Seven-day forecast of each country's daily base-currency turnover.

Daily turnover is heavy-tailed (rare very large operations), so the model is
a robust seasonal median: the forecast for a day is the median turnover of
the same weekday over the last ``weeks`` closed weeks, with days without
operations counting as zero.  Each country needs at most ``7 * weeks``
history rows, and every step is a grouped aggregate, so the job's cost
grows with the number of countries and days, not with the ledger.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.periods import as_date, date_lit, midnight
from ledgerlake.operators.filters import filter_period
from ledgerlake.plans.params import DEFAULT_TODAY
from ledgerlake.plans.reports import country_daily_turnover
from ledgerlake.session import pinned
from ledgerlake.sources.tables import Ledger, load_tables

HORIZON_DAYS = 7
HISTORY_WEEKS = 4


def daily_history(ledger: Ledger, today, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Per country and closed day of the last ``weeks`` weeks: turnover, zero-filled."""
    today = as_date(today)
    first = today - _dt.timedelta(days=7 * weeks)
    recent = filter_period(ledger.operations, first, midnight(today) - _dt.timedelta(microseconds=1))
    daily = pinned(country_daily_turnover(ledger.with_operations(recent)))  # one row per country and day
    countries = daily.groupBy("id_country").agg(F.first("name_country").alias("name_country"))
    days = countries.withColumn(
        "report_date", F.explode(F.sequence(date_lit(first), date_lit(today - _dt.timedelta(days=1)))))
    return (days.join(daily.select("id_country", "report_date", "turnover"),
                      ["id_country", "report_date"], "left")
            .select("id_country", "name_country", "report_date",
                    F.dayofweek("report_date").alias("weekday"),
                    F.coalesce(F.col("turnover"), F.lit(0).cast("decimal(38,14)")).alias("turnover")))


def forecast_turnover(ledger: Ledger, today=DEFAULT_TODAY, weeks: int = HISTORY_WEEKS,
                      horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast rows for the ``horizon`` days from ``today`` on, for every country with
    turnover in the history: the weekday median and the number of history days used."""
    today = as_date(today)
    history = daily_history(ledger, today, weeks)
    per_weekday = history.groupBy("id_country", "name_country", "weekday").agg(
        F.median("turnover").cast("double").alias("turnover_forecast"),
        F.count(F.lit(1)).alias("history_days"))
    # the forecast days: ``horizon`` rows, joined to the medians by weekday
    days = (ledger.operations.sparkSession.range(1)
            .select(F.explode(F.sequence(date_lit(today),
                                         date_lit(today + _dt.timedelta(days=horizon - 1))))
                    .alias("forecast_date"))
            .withColumn("weekday", F.dayofweek("forecast_date")))
    return (per_weekday.join(F.broadcast(days), "weekday")
            .select("id_country", "name_country", "forecast_date",
                    (F.datediff("forecast_date", date_lit(today)) + 1).cast("int").alias("horizon"),
                    "turnover_forecast", F.col("history_days").cast("int")))


def daily_turnover_forecast_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    return forecast_turnover(load_tables(spark, tables_dir), today)
