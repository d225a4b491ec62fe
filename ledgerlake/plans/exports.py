"""Reports exported as text tables whose first row holds the column captions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.export import as_text, number_rows, with_header_row, write_text_table
from ledgerlake.operators.filters import filter_period
from ledgerlake.operators.measures import (label_totals, measure_names, rollup_country_type, rollup_display_order,
                                           totals_by, truncate_measures)
from ledgerlake.plans.params import DEFAULT_END, DEFAULT_START, DEFAULT_USER
from ledgerlake.plans.reports import popular_operations, user_report
from ledgerlake.session import new_run_dir, pinned
from ledgerlake.sources.schemas import MEASURES
from ledgerlake.sources.tables import Ledger, load_tables

# Column captions of the exported reports, in column order.
REPORT_CAPTIONS = ["Country", "Operation type", "Turnover", "Turnover debt", "Turnover credit",
                   "Comission", "Users Turnover", "Users Turnover debt", "Users Turnover credit"]
USER_REPORT_CAPTIONS = ["User ID", "Operation type", "Turnover", "Turnover debt",
                        "Turnover credit", "Comission", "User Turnover", "User Turnover debt",
                        "User Turnover credit", "Rubles Turnover", "Rubles Turnover debt",
                        "Rubles Turnover credit", "Rubles Comission", "Rubles User Turnover",
                        "Rubles User Turnover debt", "Rubles User Turnover credit"]
POPULAR_CAPTIONS = ["Popularity", "Operation type", "Number of operations"]


def report_text(ledger: Ledger, start, end) -> DataFrame:
    """The turnover report as text in display order: countries by name (NULL first), each
    country's detail rows by type name and then its subtotal; the grand total last."""
    detail = totals_by(ledger, filter_period(ledger.operations, start, end),
                       ["name_country", "name_oper"])
    rolled = rollup_country_type(detail)
    numbered = number_rows(rolled, rollup_display_order())
    labelled = truncate_measures(label_totals(numbered, keep=["position"]), MEASURES)
    return as_text(labelled, ["country", "operation_type", *MEASURES], MEASURES)


def user_report_text(ledger: Ledger, user_id: int, start, end) -> DataFrame:
    """One user's report as text: detail rows by type name (NULL first) then id; total last."""
    report = user_report(ledger, user_id, start, end)
    order = [F.col("level").asc(), F.col("operation_type").asc_nulls_first(),
             F.col("id_type_oper").asc_nulls_first()]
    names = measure_names(own=True)
    return as_text(number_rows(report, order), ["user_id", "operation_type", *names], names)


def popular_operations_text(ledger: Ledger, start, end) -> DataFrame:
    ranking = popular_operations(ledger, start, end).withColumn("position", F.col("popularity"))
    return as_text(ranking, ["popularity", "operation_type", "operations"])


def _export(spark: SparkSession, table: DataFrame, label: str) -> DataFrame:
    """Write the text table and return it; the table (one row per report line) is pinned
    first so writing and returning it compute the report once."""
    lines = pinned(table)
    write_text_table(lines, new_run_dir(spark, label) + "/table")
    return lines


def export_report_with_captions_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START,
                                    end=DEFAULT_END) -> DataFrame:
    table = with_header_row(report_text(load_tables(spark, tables_dir), start, end), REPORT_CAPTIONS)
    return _export(spark, table, "export-report")


def export_user_report_with_captions_job(spark: SparkSession, tables_dir: str,
                                         user_id: int = DEFAULT_USER, start=DEFAULT_START,
                                         end=DEFAULT_END) -> DataFrame:
    rows = user_report_text(load_tables(spark, tables_dir), user_id, start, end)
    return _export(spark, with_header_row(rows, USER_REPORT_CAPTIONS), "export-user-report")


def export_popular_operations_with_captions_job(spark: SparkSession, tables_dir: str,
                                                start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    rows = popular_operations_text(load_tables(spark, tables_dir), start, end)
    return _export(spark, with_header_row(rows, POPULAR_CAPTIONS), "export-popular")
