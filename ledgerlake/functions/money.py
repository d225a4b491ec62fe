"""Exact decimal arithmetic for base-currency values, commissions and truncation.

Spark widens decimal products by adding precisions; once the result passes 38
digits it silently drops scale.  Every product here therefore narrows its
operands first so the exact result fits in 38 digits:

* ``gross``      amount sum x rate decimal(15,5)    -> decimal(38,10)
* ``fee``/``keep`` commission percent x 0.01        -> decimal(6,4)
* commission/net gross x decimal(6,4)               -> decimal(38,14)

A large value is cut into a multiple of 10^9 and a remainder, each is multiplied
exactly, and the products are added.  Any stored total below 10^23 is exact; one that
does not fit raises an error, with ANSI mode off too, and never rounds.  Net is computed as ``gross x (1 - fee)`` and never as
``gross - commission``, which would lose a digit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import MEASURE_TYPE, MEASURES

REPORT_TYPE = "decimal(30,5)"
BILLION = Decimal(10**9)


def one_hundredth() -> Column:
    """The exact decimal literal 0.01 (a Python float would turn the product into a double)."""
    return F.lit(Decimal("0.01"))


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_or_zero(rate="base_rate") -> Column:
    """A missing currency rate values the amount at zero."""
    return F.coalesce(col(rate), F.lit(Decimal("0")).cast("decimal(15,5)"))


def fee_rate(commission_pct="comission") -> Column:
    """Commission percentage as a fraction, decimal(6,4); a missing percentage charges nothing."""
    pct = F.coalesce(col(commission_pct), F.lit(Decimal("0")).cast("decimal(5,2)"))
    return (pct * one_hundredth()).cast("decimal(6,4)")


def keep_rate(commission_pct="comission") -> Column:
    """The fraction left after commission, ``1 - fee``, as an exact decimal(6,4)."""
    pct = F.coalesce(col(commission_pct), F.lit(Decimal("0")).cast("decimal(5,2)"))
    return ((F.lit(100) - pct) * one_hundredth()).cast("decimal(6,4)")


def fitting(result: Column, *sources: Column) -> Column:
    """``result``, or an error where it is NULL although every source has a value."""
    known = F.lit(True)
    for source in sources:
        known = known & source.isNotNull()
    return F.when(result.isNull() & known, F.raise_error(F.lit("a money amount exceeds 38 digits"))
                  .cast("decimal(38,14)")).otherwise(result)


def exact_product(value: Column, decimals: int, factor: Column, scale: int) -> Column:
    """Exact ``value x factor`` as decimal(38,scale) for a value, of ``decimals`` places, beyond the
    digits of one product."""
    high = F.call_function("div", value, F.lit(BILLION)).cast("decimal(16,0)")
    low = (value % F.lit(BILLION)).cast(f"decimal({9 + decimals},{decimals})")
    product = (high * factor * F.lit(BILLION)).cast(f"decimal(37,{scale})") + low * factor
    return fitting(product.cast(f"decimal(38,{scale})"), value, factor)


def to_base(amount, rate="base_rate") -> Column:
    """Exact ``amount x rate`` of a summed amount as decimal(38,10)."""
    return exact_product(col(amount), 5, rate_or_zero(rate), 10)


def base_amount(amount="amount_oper", rate="base_rate") -> Column:
    """Exact per-row base value of a decimal(19,5) amount: decimal(35,10)."""
    return col(amount) * rate_or_zero(rate)


def apply_fraction(value, fraction) -> Column:
    """Exact ``value x fraction`` for a value of scale <= 10: decimal(38,14)."""
    return exact_product(col(value).cast("decimal(38,10)"), 10, col(fraction), 14)


def truncate_decimal(value, scale: int = 5) -> Column:
    """Cut toward zero at ``scale`` places (a cast would round)."""
    v = col(value)
    return F.when(v >= 0, F.floor(v, F.lit(scale))).otherwise(F.ceil(v, F.lit(scale)))


def truncate_report(value) -> Column:
    """A measure as shown in reports: cut toward zero to 5 places, decimal(30,5)."""
    return truncate_decimal(col(value).cast(MEASURE_TYPE), 5).cast(REPORT_TYPE)


def split_by_move(value, move="move") -> tuple[Column, Column]:
    """Route a value to debit (move = -1) or credit (move = 1); NULL otherwise."""
    m = col(move)
    return F.when(m == -1, col(value)), F.when(m == 1, col(value))


def signed_amount(amount="amount_oper", move="move") -> Column:
    """What an operation changes its account by, decimal(19,5): plus the amount for move 1, minus it for
    move -1; other moves and missing amounts change nothing."""
    debit, credit = split_by_move(amount, move)
    return F.coalesce(credit, -debit, F.lit(0)).cast("decimal(19,5)")


def measure_columns(gross="gross", commission="commission", net="net", move="move",
                    prefix: str = "") -> dict[str, Column]:
    """The seven per-row measures from gross, commission and net values."""
    g = col(gross).cast(MEASURE_TYPE)
    n = col(net).cast(MEASURE_TYPE)
    g_dbt, g_krd = split_by_move(g, move)
    n_dbt, n_krd = split_by_move(n, move)
    values = [g, g_dbt, g_krd, col(commission).cast(MEASURE_TYPE), n, n_dbt, n_krd]
    return {prefix + m: v for m, v in zip(MEASURES, values)}


def exact_sum(value: Column) -> Column:
    """The sum as decimal(38,14), NULL when no value is known; one that does not fit is an error."""
    known = F.when(F.count(value) > 0, F.lit(True))
    return fitting(F.sum(value).cast(MEASURE_TYPE), known)


def sum_columns(names, prefix: str = "") -> list[Column]:
    """Exact sums of measure columns, kept at decimal(38,14); all-NULL sums stay NULL."""
    return [exact_sum(F.col(prefix + m)).alias(prefix + m) for m in names]
