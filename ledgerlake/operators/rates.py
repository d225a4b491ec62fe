"""Exchange rates with a history: the rate in force on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.asof import with_last_event


def published_rates(rates: DataFrame) -> DataFrame:
    """One rate per currency and first day it holds: the one published last, which corrects those before."""
    return rates.groupBy("id_currency", "valid_from").agg(F.max_by("base_rate", "id_rate").alias("base_rate"))


def with_day_rate(df: DataFrame, rates: DataFrame, day: str = "report_date", name: str = "day_rate") -> DataFrame:
    """Add the rate in force on ``day`` for the row's ``id_currency``.

    A rate holds from its first day until the currency's next one.  It is NULL before the first, and
    while a rate without a value holds.
    """
    entries = published_rates(rates).withColumnRenamed("valid_from", day)
    return (with_last_event(df, entries, "id_currency", day, ["base_rate"])
            .withColumn(name, F.col("last_event.base_rate")).drop("last_event"))
