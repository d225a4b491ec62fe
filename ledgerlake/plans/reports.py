"""Period reports over the ledger: turnover by country and type, user statements,
popularity rankings and related breakdowns.

All measures are exact decimal sums (see ``ledgerlake.functions.money``);
reports shown to people cut them toward zero to 5 places after the last sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_sum, measure_columns
from ledgerlake.functions.periods import date_lit, to_day
from ledgerlake.operators.enrich import lookup_operation_type, with_hashed_accounts
from ledgerlake.operators.filters import filter_period, filter_user_period
from ledgerlake.operators.measures import (label_totals, ledger_partials, measure_names,
                                           rollup_country_type, sum_measures, totals_by,
                                           truncate_measures, value_partials, valued_operations)
from ledgerlake.operators.ranking import rank_by_count, top_k
from ledgerlake.plans.params import DEFAULT_END, DEFAULT_START, DEFAULT_TOP_K, DEFAULT_USER
from ledgerlake.sources.schemas import MEASURE_TYPE, MEASURES
from ledgerlake.sources.tables import Ledger, load_tables, spread

REPORT_COLUMNS = ["country", "operation_type", *MEASURES, "level"]


# --------------------------------------------------------------------------- turnover report

def report_from_detail(detail: DataFrame) -> DataFrame:
    """Roll exact per-(country name, type name) sums up to subtotals and a grand total,
    label them and cut every measure to 5 places."""
    rolled = rollup_country_type(detail)
    return truncate_measures(label_totals(rolled), MEASURES).select(*REPORT_COLUMNS)


def turnover_report(ledger: Ledger, start, end, name_collation: str | None = None) -> DataFrame:
    """Seven base-currency measures by country and operation type for ``start <= dt <= end``,
    with a subtotal per country (``level`` 1) and a grand total (``level`` 2).

    Names are compared exactly (binary) unless ``name_collation`` names a Spark collation
    such as ``UNICODE_CI_AI``, under which names differing only in case or accents merge.
    """
    ops = filter_period(ledger.operations, start, end)
    names = ["name_country", "name_oper"]
    valued = valued_operations(ledger, ops)
    if name_collation:
        valued = valued.withColumns({c: F.collate(c, name_collation) for c in names})
    report = report_from_detail(sum_measures(valued, names))
    if name_collation:
        report = report.withColumns({c: F.col(c).cast("string")
                                     for c in ("country", "operation_type")})
    return report


def turnover_report_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                        end=DEFAULT_END) -> DataFrame:
    return turnover_report(load_tables(spark, tables_dir), start, end)


def country_type_totals(ledger: Ledger, start, end) -> DataFrame:
    """Exact, untruncated measures per (id_country, id_type_oper) for a period."""
    ops = filter_period(ledger.operations, start, end)
    return totals_by(ledger, ops, ["id_country", "id_type_oper"])


def country_type_totals_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                            end=DEFAULT_END) -> DataFrame:
    return country_type_totals(load_tables(spark, tables_dir), start, end)


# --------------------------------------------------------------------------- user statements

USER_COLUMNS = ["user_id", "id_type_oper", "operation_type", "level", *measure_names(own=True)]


def user_statements_from(ledger: Ledger, ops: DataFrame) -> DataFrame:
    """Per user: one row per type id (``level`` 0) and a total row (``level`` 1), each with
    the seven measures in the account's own currency and, prefixed ``base_``, in the base
    currency.  Types sharing a name stay apart.

    Both levels come from one grouping-sets aggregation over the valued partial sums, so
    the ledger is scanned once.
    """
    valued = value_partials(ledger_partials(ops), ledger, country=False, own=True)
    names = measure_names(own=True)
    own_cols = measure_columns("own_gross", "own_commission", "own_net")
    base_cols = measure_columns("gross", "commission", "net", prefix="base_")
    aggs = [exact_sum(v).alias(k) for k, v in {**own_cols, **base_cols}.items()]
    keys = ["id_user", "id_type_oper", "name_oper"]
    both = valued.groupingSets([keys, ["id_user"]], *keys).agg(
        *aggs, F.grouping("id_type_oper").cast("int").alias("level"))
    return truncate_measures(both, names).select(
        F.col("id_user").alias("user_id"), "id_type_oper",
        F.col("name_oper").alias("operation_type"), "level", *names)


def user_statements(ledger: Ledger, start, end) -> DataFrame:
    """Statements of every user active in ``[start, end]`` at once."""
    return user_statements_from(ledger, filter_period(ledger.operations, start, end))


def user_report(ledger: Ledger, user_id: int, start, end) -> DataFrame:
    """One user's statement for ``[start, end]``."""
    return user_statements_from(ledger, filter_user_period(ledger.operations, user_id, start, end))


def user_statements_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                        end=DEFAULT_END) -> DataFrame:
    return user_statements(load_tables(spark, tables_dir), start, end)


def user_report_job(spark: SparkSession, tables_dir: str, user_id: int = DEFAULT_USER,
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return user_report(load_tables(spark, tables_dir), user_id, start, end)


# --------------------------------------------------------------------------- popularity

def type_counts(ledger: Ledger, ops: DataFrame, by=()) -> DataFrame:
    """Operations per type id (and ``by`` keys), joined to the type name; unknown types drop."""
    counts = ops.groupBy(*by, "id_type_oper").agg(F.count(F.lit(1)).alias("operations"))
    return lookup_operation_type(counts, ledger).drop("comission").withColumnRenamed("name_oper", "operation_type")


def popular_operations(ledger: Ledger, start, end) -> DataFrame:
    """Types used in ``[start, end]`` numbered by descending count (``popularity`` 1..n)."""
    counts = type_counts(ledger, filter_period(ledger.operations, start, end))
    return rank_by_count(counts).select("popularity", "id_type_oper", "operation_type",
                                        "operations")


def popular_operations_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    return popular_operations(load_tables(spark, tables_dir), start, end)


def popular_operations_by_country(ledger: Ledger, start, end) -> DataFrame:
    """Types ranked by count within each country of the operating user."""
    t = ledger.dimensions()
    ops = filter_period(t.operations, start, end)
    # Count per (user, type) first: the join to users then moves one row per
    # active pair instead of one per operation.
    per_user = ops.groupBy("id_user", "id_type_oper").agg(F.count(F.lit(1)).alias("n"))
    per_country = (per_user.join(t.users.select("id_user", "id_country"), "id_user")
                   .join(t.countries, "id_country")
                   .groupBy("id_country", "name_country", "id_type_oper")
                   .agg(F.sum("n").alias("operations")))
    types = t.type_opers.select("id_type_oper", F.col("name_oper").alias("operation_type"))
    ranked = rank_by_count(per_country.join(types, "id_type_oper"), ["id_country"])
    return ranked.select("id_country", "name_country", "popularity", "id_type_oper",
                         "operation_type", "operations")


def popular_operations_by_country_job(spark: SparkSession, tables_dir: str,
                                      start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return popular_operations_by_country(load_tables(spark, tables_dir), start, end)


# --------------------------------------------------------------------------- other breakdowns

def country_daily_turnover(ledger: Ledger) -> DataFrame:
    """Daily base-currency turnover, commission and net per country id over the whole ledger."""
    ops = ledger.operations.where(F.col("dt").isNotNull())
    by = [F.to_date("dt").alias("report_date")]
    totals = totals_by(ledger, ops, ["report_date", "id_country", "name_country"], by, rows=True)
    return totals.select("report_date", "id_country", "name_country",
                         F.col("operations").cast("bigint"), "turnover", "commission", "net")


def country_daily_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_daily_turnover(load_tables(spark, tables_dir))


def top_users_by_turnover(ledger: Ledger, start, end, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` users with the largest base-currency turnover (NULL last, then id)."""
    from ledgerlake.functions.money import to_base
    t = ledger.dimensions()
    ops = filter_period(t.operations, start, end)
    per_user = (ops.groupBy("id_user")
                .agg(F.sum("amount_oper").alias("amount"), F.count(F.lit(1)).alias("rows"))
                .join(t.users.select("id_user", "id_currency"), "id_user")
                .join(t.currencies.select("id_currency", "base_rate"), "id_currency")
                .select("id_user",
                        to_base("amount", "base_rate").cast(MEASURE_TYPE).alias("turnover"),
                        F.col("rows").cast("bigint").alias("operations")))
    order = [F.col("turnover").desc_nulls_last(), F.col("id_user").asc()]
    return top_k(per_user, k, order).select("rank", "id_user", "turnover", "operations")


def top_users_by_turnover_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                              end=DEFAULT_END, k: int = DEFAULT_TOP_K) -> DataFrame:
    return top_users_by_turnover(load_tables(spark, tables_dir), start, end, k)


def currency_turnover(ledger: Ledger, start, end) -> DataFrame:
    """Turnover per account currency in that currency and in the base currency."""
    from ledgerlake.functions.money import to_base
    t = ledger.dimensions()
    ops = filter_period(t.operations, start, end)
    per_user = (ops.groupBy("id_user")
                .agg(F.sum("amount_oper").alias("amount"), F.count(F.lit(1)).alias("rows")))
    joined = (per_user.join(t.users.select("id_user", "id_currency"), "id_user")
              .join(t.currencies, "id_currency"))
    return (joined.groupBy("id_currency", "name_currency")
            .agg(F.sum("rows").cast("bigint").alias("operations"),
                 F.sum("amount").cast("decimal(38,5)").alias("own_turnover"),
                 F.sum(to_base("amount", "base_rate").cast(MEASURE_TYPE)).cast(MEASURE_TYPE)
                 .alias("base_turnover")))


def currency_turnover_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    return currency_turnover(load_tables(spark, tables_dir), start, end)


# --------------------------------------------------------------------------- approximations

def active_users_approx(ledger: Ledger, start, end, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct active users per (id_country, id_type_oper).

    Each group keeps a mergeable HLL sketch (``hll_sketch_agg``): small groups
    are counted exactly in the sketch's list mode, large ones with a relative
    standard error of about ``1.04 / sqrt(2**lg_config_k)`` (0.8% by default).
    Sketches combine map-side, so a group holding a third of all rows costs
    one sketch per task rather than a shuffle of its rows, and daily sketches
    could be unioned into any period.
    """
    t = ledger.dimensions()
    ops = filter_period(t.operations, start, end)
    pairs = ops.select("id_user", "id_type_oper").distinct()
    joined = (pairs.join(t.users, "id_user")
              .join(t.currencies.select("id_currency"), "id_currency")
              .join(t.countries.select("id_country"), "id_country")
              .join(t.type_opers.select("id_type_oper"), "id_type_oper"))
    sketch = F.hll_sketch_agg("id_user", lg_config_k)
    return (joined.groupBy("id_country", "id_type_oper")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("users_estimate"))
            .withColumn("users_estimate", F.greatest(F.col("users_estimate"), F.lit(1.0))))


def active_users_approx_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                            end=DEFAULT_END) -> DataFrame:
    return active_users_approx(load_tables(spark, tables_dir), start, end)


def active_user_sketches_by_day(ledger: Ledger, start=None, end=None,
                                lg_config_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of active users per (report_date, id_country, id_type_oper).

    Users count under the same joins as ``active_users_approx``.  The sketches
    are stored once per day; ``active_users_from_sketches`` unions them into
    distinct-user estimates for any run of days without rescanning the ledger.
    Rows are first reduced to distinct (day, user, type) triples, combined
    map-side, so a busy user adds at most one row per day and type to the
    shuffle and to the users join.  Rows without a time belong to no day.
    """
    t = ledger.dimensions()
    ops = t.operations if start is None else filter_period(t.operations, start, end)
    triples = (ops.where(F.col("dt").isNotNull())
               .select(to_day("dt").alias("report_date"), "id_user", "id_type_oper").distinct())
    joined = (triples.join(t.users.select("id_user", "id_country", "id_currency"), "id_user")
              .join(t.currencies.select("id_currency"), "id_currency")
              .join(t.countries.select("id_country"), "id_country")
              .join(t.type_opers.select("id_type_oper"), "id_type_oper"))
    sketch = F.hll_sketch_agg("id_user", lg_config_k)
    return (joined.groupBy("report_date", "id_country", "id_type_oper")
            .agg(sketch.alias("users_sketch"))
            .withColumn("users_estimate",
                        F.greatest(F.hll_sketch_estimate("users_sketch").cast("double"),
                                   F.lit(1.0)))
            .select("report_date", "id_country", "id_type_oper", "users_estimate",
                    "users_sketch"))


def active_users_from_sketches(sketches: DataFrame, first_day, last_day) -> DataFrame:
    """Distinct-user estimates per (id_country, id_type_oper) over ``first_day..last_day``,
    from daily sketches: a user active on several days counts once."""
    days = sketches.where(F.col("report_date").between(date_lit(first_day), date_lit(last_day)))
    merged = F.hll_union_agg("users_sketch")
    return (days.groupBy("id_country", "id_type_oper")
            .agg(F.greatest(F.hll_sketch_estimate(merged).cast("double"), F.lit(1.0))
                 .alias("users_estimate")))


def active_users_by_day_sketch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_user_sketches_by_day(load_tables(spark, tables_dir))


def amount_quantiles_approx(ledger: Ledger, start, end, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-operation base values per type id.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most ``1/accuracy``, so a hot type never gathers its rows in
    one place; each returned value is one of the group's values.
    """
    from ledgerlake.functions.money import base_amount
    t = with_hashed_accounts(ledger.dimensions())
    ops = spread(filter_period(t.operations, start, end))
    rows = (ops.select("id_user", "id_type_oper", "amount_oper")
            .join(t.users.select("id_user", "id_currency"), "id_user")
            .join(t.currencies.select("id_currency", "base_rate"), "id_currency")
            .join(t.type_opers.select("id_type_oper"), "id_type_oper")
            .select("id_type_oper", base_amount("amount_oper", "base_rate").alias("v"))
            .where(F.col("v").isNotNull()))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("id_type_oper")
            .agg(F.count(F.lit(1)).alias("operations"), q.alias("q"))
            .select("id_type_oper", "operations",
                    *[F.col("q")[i].cast("double").alias(n) for i, n in
                      enumerate(["p50", "p90", "p99"])]))


def amount_quantiles_approx_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                                end=DEFAULT_END) -> DataFrame:
    return amount_quantiles_approx(load_tables(spark, tables_dir), start, end)
