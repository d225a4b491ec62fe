"""Jobs on the user checks in the log: which check came before each operation, how each rule fared, and which
accounts belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import json_string, json_strings
from ledgerlake.operators.asof import with_last_event
from ledgerlake.operators.groups import linked_groups
from ledgerlake.sources.tables import read_table, spread


def last_check_per_operation(operations: DataFrame, log: DataFrame) -> DataFrame:
    """Every operation with the user's last check at or before it, however old.

    ``seconds_since_check`` is in whole seconds.  Of several checks logged at that very time the largest
    result code counts as ``message``.  All three columns are NULL for an operation that ran unchecked.
    """
    checks = log.groupBy("id_user", "dt").agg(F.max("message").alias("message"))
    check = F.col("last_event")
    age = (F.col("dt") - check["dt"]).cast("interval second").cast("bigint")
    return (with_last_event(operations.select("id_operation", "dt", "id_user"), checks, "id_user", "dt", ["message"])
            .select("id_operation", "dt", "id_user", check["dt"].alias("last_check_dt"),
                    age.alias("seconds_since_check"), check["message"].alias("message")))


def last_check_per_operation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_check_per_operation(read_table(spark, tables_dir, "operations"),
                                    read_table(spark, tables_dir, "log_check_user"))


def check_results_by_rule(log: DataFrame) -> DataFrame:
    """Per day and rule: the checks that ran it, those with a result other than 0, those without a result,
    and the number of different users.

    The rules of a check are the strings in the array ``checks`` of its request.  A request that is not one
    well-formed JSON object without repeated keys names no rules.  Checks are counted per user first, so a
    busy user is one row per day and rule before the users are counted.
    """
    rules = (log.select(F.to_date("dt").alias("day"), "id_user", "message",
                        json_strings("checks")(F.col("incoming_params")).alias("rules"))
             .select("day", "id_user", "message", F.explode("rules").alias("rule")))
    per_user = rules.groupBy("day", "rule", "id_user").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("message") != 0).alias("nonzero"),
        F.count_if(F.col("message").isNull()).alias("no_result"))
    return per_user.groupBy("day", "rule").agg(
        *[F.sum(name).alias(name) for name in ("checks", "nonzero", "no_result")], F.count("id_user").alias("users"))


def check_results_by_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_results_by_rule(spread(read_table(spark, tables_dir, "log_check_user")))


def linked_accounts(log: DataFrame) -> DataFrame:
    """Accounts that used the same address, directly or through other accounts, with the smallest id of their
    group and the group's size.

    The address is the string ``ip`` of a check's request, compared exactly.  A request that is not one
    well-formed JSON object without repeated keys has none.
    """
    uses = log.where("id_user IS NOT NULL").select("id_user", json_string("ip")(F.col("incoming_params")).alias("address"))
    return linked_groups(uses, "id_user", "address").withColumnRenamed("members", "accounts")


def linked_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_accounts(spread(read_table(spark, tables_dir, "log_check_user")))
