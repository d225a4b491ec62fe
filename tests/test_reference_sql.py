"""Every job with reference SQL returns exactly what DuckDB computes from the same tables,
on the small scale and on the odd tables (nulls, repeated rows and keys)."""

import pytest

from ledgerlake.plans import (balances, calendar, checks, corrections, day_rates, exports, ingest, ledger_rows, lookups,
                              quality, reports, retention, summary)
from ledgerlake.plans.oracle import oracle_queries
from ledgerlake.streaming import balances as stream_balances
from ledgerlake.streaming import consolidate as stream_consolidate
from ledgerlake.streaming import log as stream_log
from ledgerlake.streaming import popularity as stream_popularity

from .conftest import data_root, duck, normalise

JOBS = {
    "turnover_report": reports.turnover_report_job,
    "country_type_totals": reports.country_type_totals_job,
    "user_report": reports.user_report_job,
    "user_statements": reports.user_statements_job,
    "running_balances": balances.running_balances_job,
    "balance_sheet_by_day": balances.balance_sheet_by_day_job,
    "peak_outflow_24h": balances.peak_outflow_24h_job,
    "live_balances": stream_balances.live_balances_job,
    "last_check_per_operation": checks.last_check_per_operation_job,
    "consolidate_at_day_rates": day_rates.consolidate_at_day_rates_job,
    "exchange_rate_effect": day_rates.exchange_rate_effect_job,
    "post_late_corrections": corrections.post_late_corrections_job,
    "find_operations": lookups.find_operations_job,
    "close_months_and_years": calendar.close_months_and_years_job,
    "user_operation_details": ledger_rows.user_operation_details_job,
    "popular_operations": reports.popular_operations_job,
    "popular_operations_by_country": reports.popular_operations_by_country_job,
    "country_daily_turnover": reports.country_daily_turnover_job,
    "top_users_by_turnover": reports.top_users_by_turnover_job,
    "currency_turnover": reports.currency_turnover_job,
    "load_ledger": ledger_rows.load_ledger_job,
    "operations_in_period": ledger_rows.operations_in_period_job,
    "user_operations_in_period": ledger_rows.user_operations_in_period_job,
    "raw_edge_operations": ledger_rows.raw_edge_operations_job,
    "pending_operations": ledger_rows.pending_operations_job,
    "enrich_operations": ledger_rows.enrich_operations_job,
    "operations_in_base_currency": ledger_rows.operations_in_base_currency_job,
    "commission_split": ledger_rows.commission_split_job,
    "debit_credit_split": ledger_rows.debit_credit_split_job,
    "daily_totals": summary.daily_totals_job,
    "consolidate_daily": summary.consolidate_daily_job,
    "consolidate_catch_up": summary.consolidate_catch_up_job,
    "summary_for_days": summary.summary_for_days_job,
    "named_daily_summary": summary.named_daily_summary_job,
    "resume_point": summary.resume_point_job,
    "turnover_report_hybrid": summary.turnover_report_hybrid_job,
    "restate_days": summary.restate_days_job,
    "store_log_by_day": retention.store_log_by_day_job,
    "log_day_inventory": retention.log_day_inventory_job,
    "drop_log_days": retention.drop_log_days_job,
    "missing_log_days": retention.missing_log_days_job,
    "expired_log_days": retention.expired_log_days_job,
    "rotate_log": retention.rotate_log_job,
    "rotate_log_daily_replay": retention.rotate_log_daily_replay_job,
    "bucket_log_rows": retention.bucket_log_rows_job,
    "log_rotation_summary": retention.log_rotation_summary_job,
    "validate_operations": quality.validate_operations_job,
    "validate_dimensions": quality.validate_dimensions_job,
    "audit_foreign_keys": quality.audit_foreign_keys_job,
    "audit_duplicate_keys": quality.audit_duplicate_keys_job,
    "deduplicate_operations": quality.deduplicate_operations_job,
    "turnover_report_deduplicated": quality.turnover_report_deduplicated_job,
    "write_ledger_by_day": quality.write_ledger_by_day_job,
    "fill_inbox_defaults": ingest.fill_inbox_defaults_job,
    "assign_operation_ids": ingest.assign_operation_ids_job,
    "ingest_operations": ingest.ingest_operations_job,
    "inbox_quarantine": ingest.inbox_quarantine_job,
    "export_report_with_captions": exports.export_report_with_captions_job,
    "export_user_report_with_captions": exports.export_user_report_with_captions_job,
    "export_popular_operations_with_captions": exports.export_popular_operations_with_captions_job,
    "consolidate_stream": stream_consolidate.consolidate_stream_job,
    "store_log_stream": stream_log.store_log_stream_job,
    "popularity_stream": stream_popularity.popularity_stream_job,
}

# The daily catch-up replays forty daily runs; once on the small scale is enough.
SLOW = {"consolidate_catch_up"}


def test_every_reference_sql_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, folder, name):
    if folder == "odd" and name in SLOW:
        pytest.skip("covered on the small scale")
    tables = data_root() / folder
    expected = duck(tables).execute(oracle_queries()[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, str(tables)).collect()]
    assert normalise(got) == normalise(expected)


@pytest.mark.parametrize("name", ["turnover_report", "operations_in_period", "bucket_log_rows",
                                  "missing_log_days", "raw_edge_operations", "fill_inbox_defaults"])
def test_results_do_not_depend_on_session_zone(spark, name):
    """Naive timestamps and their literals never shift with the session time zone."""
    tables = data_root() / "sf0.001"
    expected = duck(tables).execute(oracle_queries()[name]).fetchall()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in JOBS[name](spark, str(tables)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert normalise(got) == normalise(expected)
