"""Account balances after every operation and day by day, and the most that accounts paid out in 24 hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import signed_amount, to_base
from ledgerlake.functions.periods import date_lit
from ledgerlake.operators.dedup import deduplicate_operations
from ledgerlake.operators.rates import with_day_rate
from ledgerlake.session import in_all_partitions
from ledgerlake.sources.tables import read_table

# Accounts with fewer operations are added up in one go, each within one task.
BUSY_ACCOUNT = 100_000


def running_balances(operations: DataFrame, busy_from: int = BUSY_ACCOUNT) -> DataFrame:
    """Each operation's ``change`` to its account and the ``balance`` after it, by time, then id.

    Exact replays count once, ids whose copies differ and rows without a time or account are
    left out, and a missing amount changes nothing.  Accounts with ``busy_from`` or more received
    operations are spread over as many groups as they have minutes: changes are summed per minute
    first, and only those sums run over such an account's whole life.
    """
    clean, _ = deduplicate_operations(operations)
    busy = F.broadcast(operations.where("id_user IS NOT NULL").groupBy("id_user").agg(F.count(F.lit(1)).alias("received"))
                       .where(F.col("received") >= busy_from).select("id_user", F.lit(True).alias("busy")))
    minute = F.when(F.col("busy"), F.substring(F.col("dt").cast("string"), 1, 16)).otherwise("")
    rows = (clean.where("dt IS NOT NULL AND id_user IS NOT NULL")
            .select("id_operation", "id_user", "dt", signed_amount().alias("change"))
            .join(busy, "id_user", "left").withColumn("minute", minute))
    earlier = Window.partitionBy("id_user").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    opening = (rows.where("busy").groupBy("id_user", "minute").agg(F.sum("change").alias("total"))
               .select("id_user", "minute", F.sum("total").over(earlier).alias("opening")))
    so_far = Window.partitionBy("id_user", "minute").orderBy("dt", "id_operation").rowsBetween(
        Window.unboundedPreceding, 0)
    return (rows.select("id_operation", "id_user", "dt", "change", "minute", F.sum("change").over(so_far).alias("within"))
            .join(opening, ["id_user", "minute"], "left")
            .select("id_operation", "id_user", "dt", "change",
                    (F.coalesce("opening", F.lit(0)) + F.col("within")).cast("decimal(38,5)").alias("balance")))


def running_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_balances(read_table(spark, tables_dir, "operations"))


def balance_sheet_by_day(operations: DataFrame, users: DataFrame, rates: DataFrame, first_day, last_day) -> DataFrame:
    """Per day and currency what accounts hold (``owed``) and what overdrawn ones owe, at the day's rate.

    Balances are those of :func:`running_balances` at the end of the day.  A currency has a row for every day
    from its first operation on, quiet days included.  Accounts are never repeated for every day: each day an
    account moves, only what that changes in its currency's totals is added up.  ``base_net`` is NULL
    while no rate is known.
    """
    clean, _ = deduplicate_operations(operations)
    moves = (clean.where("dt IS NOT NULL AND id_user IS NOT NULL")
             .select("id_user", F.to_date("dt").alias("day"), signed_amount().alias("change")))
    daily = in_all_partitions(moves, "id_user", "day").groupBy("id_user", "day").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("id_user").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    moved = (in_all_partitions(daily, "id_user").withColumn("after", F.sum("change").over(so_far).cast("decimal(38,5)"))
             .withColumn("before", (F.col("after") - F.col("change")).cast("decimal(38,5)"))
             .join(users.select("id_user", "id_currency"), "id_user"))
    zero = F.lit(0).cast("decimal(38,5)")
    totals = {"accounts": lambda balance: (balance != 0).cast("bigint"),
              "owed": lambda balance: F.greatest(balance, zero),
              "overdrawn": lambda balance: F.greatest(-balance, zero)}
    changes = moved.groupBy("id_currency", "day").agg(
        *[F.sum(total(F.col("after")) - total(F.col("before"))).alias(name) for name, total in totals.items()])
    by_day = Window.partitionBy("id_currency").orderBy("day")
    until_now = by_day.rowsBetween(Window.unboundedPreceding, 0)
    first, last = date_lit(first_day), date_lit(last_day)
    sheet = (changes.select("id_currency", F.greatest("day", first).alias("start"),
                            F.least(F.date_sub(F.lead("day").over(by_day), 1), last).alias("end"),
                            F.sum("accounts").over(until_now).alias("accounts"),
                            *[F.sum(name).over(until_now).cast("decimal(38,5)").alias(name) for name in ("owed", "overdrawn")])
             .where("start <= end")
             .select(F.explode(F.sequence("start", "end")).alias("report_date"), "id_currency", "accounts", "owed", "overdrawn"))
    net = to_base((F.col("owed") - F.col("overdrawn")).cast("decimal(38,5)"), "day_rate")
    calendar = rates.select("id_currency").distinct().withColumn("report_date", F.explode(F.sequence(first, last)))
    return sheet.join(with_day_rate(calendar, rates), ["id_currency", "report_date"], "left").select(
        "report_date", "id_currency", "accounts", "owed", "overdrawn", "day_rate",
        F.when(F.col("day_rate").isNotNull(), net).alias("base_net"))


def balance_sheet_by_day_job(spark: SparkSession, tables_dir: str, first_day="2026-10-01",
                             last_day="2026-11-09") -> DataFrame:
    operations, users, rates = (read_table(spark, tables_dir, name) for name in ("operations", "users", "currency_rates"))
    return balance_sheet_by_day(operations, users, rates, first_day, last_day)


def peak_outflow_24h(operations: DataFrame) -> DataFrame:
    """The most that each account paid out within 24 hours, and when that window ended (the earliest, if several).

    A window ends with a payment and leaves out one made exactly 24 hours before.  Every payment adds its
    amount at its time and takes it back 24 hours later, so a day starts with what it takes back in all, and
    the running sum from there is the window's.  No sum runs over more than one day of an account.
    """
    clean, _ = deduplicate_operations(operations)
    enters = F.struct(F.col("dt").alias("at"), F.col("amount_oper").alias("amount"), F.lit(1).alias("rows"))
    leaves = F.struct((F.col("dt") + F.expr("INTERVAL 24 HOURS")).alias("at"), (-F.col("amount_oper")).alias("amount"),
                      F.lit(-1).alias("rows"))
    steps = (clean.where("move = -1 AND dt IS NOT NULL AND id_user IS NOT NULL AND amount_oper IS NOT NULL")
             .select("id_user", F.inline(F.array(enters, leaves))).withColumn("day", F.to_date("at")))
    by_time = Window.partitionBy("id_user", "day").orderBy("at")
    so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    all_day = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def in_window(name: str) -> Column:
        taken_back = F.sum(F.when(F.col("rows") < 0, F.col(name)).otherwise(0)).over(all_day)
        return F.sum(name).over(so_far) - taken_back

    windows = (in_all_partitions(steps, "id_user", "day")
               .select("id_user", "at", "rows", in_window("amount").cast("decimal(38,5)").alias("outflow"),
                       in_window("rows").alias("operations")).where("rows > 0"))
    peak = F.min(F.struct((-F.col("outflow")).alias("order"), "at", "outflow", "operations")).alias("peak")
    return (windows.groupBy("id_user").agg(peak)
            .select("id_user", F.col("peak.at").alias("window_end"), "peak.outflow", "peak.operations"))


def peak_outflow_24h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_outflow_24h(read_table(spark, tables_dir, "operations"))
