"""The seven base-currency measures and their aggregation.

Valuation is pre-aggregated: operations are first summed per
``(keys..., id_user, id_type_oper, move)``.  Rate and fee are constant within
such a group, so ``sum(amount x rate x fee) = sum(amount) x rate x fee``
exactly in decimal arithmetic.  The partial sums are combined map-side before
any shuffle, which removes the skew of busy accounts (one user may own a large
share of all rows) from the join with ``users`` and shrinks the data that join
moves to one row per active (user, type, direction).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import (apply_fraction, exact_sum, fee_rate, keep_rate, measure_columns,
                                        sum_columns, to_base, truncate_report)
from ledgerlake.operators.enrich import attach_accounts
from ledgerlake.sources.schemas import MEASURE_TYPE, MEASURES
from ledgerlake.sources.tables import Ledger

BASE_PREFIX = "base_"


def ledger_partials(ops: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Sum amounts per ``(by..., id_user, id_type_oper, move)``; ``rows`` counts every row.

    NULL amounts add nothing; a group whose amounts are all NULL has a NULL
    ``amount`` (and still counts its rows).
    """
    return (ops.groupBy(*by, "id_user", "id_type_oper", "move")
            .agg(F.sum("amount_oper").alias("amount"), F.count(F.lit(1)).alias("rows")))


def value_partials(partials: DataFrame, ledger: Ledger, *, country: bool = True,
                   own: bool = False) -> DataFrame:
    """Join partial sums to their account and type and value them (see :func:`value_amounts`)."""
    return value_amounts(attach_accounts(partials, ledger, country=country), own=own)


def value_amounts(df: DataFrame, *, own: bool = False) -> DataFrame:
    """Value sums of ``amount`` exactly at their row's ``base_rate`` and ``comission``.

    Adds ``gross`` (decimal(38,10)), ``commission`` and ``net``
    (decimal(38,14)) in the base currency and, with ``own=True``, the same
    three in the account's own currency as ``own_gross``, ``own_commission``
    and ``own_net``.
    """
    fee, keep = fee_rate("comission"), keep_rate("comission")
    gross = to_base("amount", "base_rate")
    cols = {"gross": gross,
            "commission": apply_fraction(gross, fee),
            "net": apply_fraction(gross, keep)}
    if own:
        amount = F.col("amount").cast("decimal(31,5)")
        cols.update(own_gross=amount.cast(MEASURE_TYPE),
                    own_commission=(amount * fee).cast(MEASURE_TYPE),
                    own_net=(amount * keep).cast(MEASURE_TYPE))
    return df.withColumns(cols)


def sum_measures(valued: DataFrame, keys: Sequence[str], *, own: bool = False,
                 rows: bool = False) -> DataFrame:
    """Seven exact sums per ``keys``: totals, debit/credit splits, commission and net.

    With ``own=True`` the base-currency measures are prefixed ``base_`` and
    the own-currency ones keep the plain names.  ``rows`` adds the row count
    as ``operations``.
    """
    aggs = []
    if own:
        own_cols = measure_columns("own_gross", "own_commission", "own_net")
        aggs += [exact_sum(v).alias(k) for k, v in own_cols.items()]
        base_cols = measure_columns("gross", "commission", "net", prefix=BASE_PREFIX)
    else:
        base_cols = measure_columns("gross", "commission", "net")
    aggs += [exact_sum(v).alias(k) for k, v in base_cols.items()]
    if rows:
        aggs.append(F.sum("rows").alias("operations"))
    return valued.groupBy(*keys).agg(*aggs)


def measure_names(own: bool = False) -> list[str]:
    return MEASURES + [BASE_PREFIX + m for m in MEASURES] if own else list(MEASURES)


def merge_partials(df: DataFrame, keys: Sequence[str], names: Sequence[str] = MEASURES) -> DataFrame:
    """Re-sum partial totals per ``keys``; a measure NULL in every part stays NULL."""
    return df.groupBy(*keys).agg(*sum_columns(names))


def union_raw_and_summary(raw: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bag union of fresh totals and stored totals on ``keys``.

    Every measure is cast to decimal(38,14) on both sides first: a union of
    different decimal scales would silently drop digits.
    """
    cols = lambda df: df.select(*keys, *[F.col(m).cast(MEASURE_TYPE).alias(m) for m in MEASURES])
    return cols(raw).unionByName(cols(stored))


def valued_operations(ledger: Ledger, ops: DataFrame, by: Sequence[str | Column] = (), *,
                      country: bool = True, own: bool = False) -> DataFrame:
    """Pre-aggregate ``ops`` and value the partial sums (see module docstring)."""
    return value_partials(ledger_partials(ops, by), ledger, country=country, own=own)


def totals_by(ledger: Ledger, ops: DataFrame, keys: Sequence[str], by: Sequence[str | Column] = (),
              rows: bool = False) -> DataFrame:
    """Seven exact measures of ``ops`` per ``keys`` (ids and names come from the joins)."""
    return sum_measures(valued_operations(ledger, ops, by), keys, rows=rows)


def daily_totals(ledger: Ledger, ops: DataFrame) -> DataFrame:
    """Exact measures per (report_date, id_country, id_type_oper): the daily summary's rows."""
    by = [F.to_date("dt").alias("report_date")]
    return totals_by(ledger, ops.where(F.col("dt").isNotNull()),
                     ["report_date", "id_country", "id_type_oper"], by)


def rollup_country_type(detail: DataFrame) -> DataFrame:
    """Detail, per-country and grand-total rows over ``(name_country, name_oper)``.

    Grouping is by name, so ids that share a name merge.  ``level`` is 0 for
    detail rows, 1 for country subtotals and 2 for the grand total; it comes
    from the grouping flags, so a NULL name is never mistaken for a total.
    """
    return (detail.rollup("name_country", "name_oper")
            .agg(*sum_columns(MEASURES),
                 (F.grouping("name_country") + F.grouping("name_oper")).cast("int").alias("level")))


def order_rollup(rolled: DataFrame) -> DataFrame:
    """Display order of a country/type rollup (before labelling): countries by name
    (NULL first), each country's detail rows by type name and then its subtotal, and
    the grand total last."""
    return rolled.orderBy(*rollup_display_order())


def rollup_display_order() -> list[Column]:
    return [(F.col("level") == 2).asc(), F.col("name_country").asc_nulls_first(),
            F.col("level").asc(), F.col("name_oper").asc_nulls_first()]


def label_totals(rolled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Name subtotal rows ``Total for country X:`` and the grand total ``Total for all countries:``.

    A NULL country name stays NULL inside its label.
    """
    lvl = F.col("level")
    country = (F.when(lvl == 0, F.col("name_country"))
               .when(lvl == 1, F.concat(F.lit("Total for country "), F.col("name_country"), F.lit(":")))
               .otherwise(F.lit("Total for all countries:")))
    return rolled.select(country.alias("country"),
                         F.when(lvl == 0, F.col("name_oper")).alias("operation_type"),
                         *MEASURES, "level", *keep)


def truncate_measures(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cut the named measures toward zero to 5 places as decimal(30,5)."""
    return df.withColumns({m: truncate_report(m) for m in names})
