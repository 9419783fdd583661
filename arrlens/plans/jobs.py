"""Jobs over the raw tables of a data folder.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result DataFrame without collecting it.  The
fact-based reports run over rows with a known account id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arrlens.operators import accounts, analytics, arr, bookings, calendar, chains, history, models, profiling, quality, reports, staging
from arrlens.operators.checks import revenue_check_tables, run_checks
from arrlens.plans import publishing, refresh
from arrlens.sources import csv_files
from arrlens.streaming import updates as updates_stream
from arrlens.streaming.alerts import stream_renewal_alerts
from arrlens.sources.catalog import new_work_dir, stored
from arrlens.sources.schemas import RAW_COLUMNS
from arrlens.sources.tables import (
    read_check_suite,
    read_subscription_files,
    read_subscription_records,
    read_subscription_updates,
)


#: Day at whose end the records were captured; later months are contracts, not observations.
CAPTURED = date(2026, 6, 30)
LAST_OBSERVED_MONTH = CAPTURED.replace(day=1)
REFRESH_DATABASE = "revenue_refresh"
STREAM_DATABASE = "revenue_stream"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subscription_records(spark, data_dir)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_subscriptions(_raw(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str, include_end_month: bool = False) -> DataFrame:
    return arr.monthly_arr_fact(_staged(spark, data_dir), include_end_month)


def _known_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.known_accounts(_fact(spark, data_dir))


# -- staging ---------------------------------------------------------------


def cast_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.cast_subscriptions(_raw(spark, data_dir))


def normalize_free_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.normalize_free_arr(staging.cast_subscriptions(_raw(spark, data_dir)))


def valid_date_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.filter_valid_dates(staging.cast_subscriptions(_raw(spark, data_dir)))


def non_negative_arr_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.filter_non_negative_arr(staging.cast_subscriptions(_raw(spark, data_dir)))


def stage_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.publish_staged(_raw(spark, data_dir))


# -- calendar and ARR model ------------------------------------------------


def spine_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.spine_bounds(_staged(spark, data_dir))


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.month_spine(_staged(spark, data_dir))


def subscription_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.subscription_months(_staged(spark, data_dir))


def account_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return arr.account_month_totals(_staged(spark, data_dir))


def account_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return arr.account_bounds(_staged(spark, data_dir))


def account_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return arr.account_month_spine(_staged(spark, data_dir))


def fill_account_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return arr.fill_account_gaps(_staged(spark, data_dir))


def account_monthly_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    return arr.account_monthly_arr(_staged(spark, data_dir))


def monthly_arr_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.publish_fact(_raw(spark, data_dir))


def monthly_arr_fact_with_end_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fact(spark, data_dir, include_end_month=True)


# -- reports over the fact -------------------------------------------------


def calendar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.calendar_months(_known_fact(spark, data_dir))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.missing_months(_known_fact(spark, data_dir))


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fill_calendar_gaps(_known_fact(spark, data_dir))


def arr_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arr_timeline(_known_fact(spark, data_dir))


def fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fact_by_month(_known_fact(spark, data_dir))


def latest_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_month_rows(_known_fact(spark, data_dir))


def latest_arr_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_arr_row(_known_fact(spark, data_dir))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_customers(_known_fact(spark, data_dir))


def current_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_arr(_known_fact(spark, data_dir))


def current_arr_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.current_arr_display(_known_fact(spark, data_dir))


def arr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arr_trend(_known_fact(spark, data_dir))


def change_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.change_category_counts(_known_fact(spark, data_dir))


def arr_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arr_growth_by_month(_known_fact(spark, data_dir))


# -- analytics -------------------------------------------------------------


def arr_movement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.arr_movement_bridge(_known_fact(spark, data_dir))


def arr_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.arr_by_product_line(_staged(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(_known_fact(spark, data_dir))


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.net_revenue_retention(_known_fact(spark, data_dir))


def renewal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.renewal_rates(_staged(spark, data_dir), CAPTURED)


def top_accounts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_accounts_by_month(_known_fact(spark, data_dir))


def account_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.account_lifetime_summary(_known_fact(spark, data_dir))


def logo_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.logo_churn_rate(_known_fact(spark, data_dir))


def expiring_arr_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.expiring_arr_by_month(_staged(spark, data_dir))


def free_to_paid_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.free_to_paid_conversions(_known_fact(spark, data_dir))


def approx_active_accounts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_active_accounts_by_month(_known_fact(spark, data_dir))


def approx_arr_percentiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_arr_percentiles_by_month(_known_fact(spark, data_dir))


def staged_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.staged_null_counts(_staged(spark, data_dir))


def signed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.signed_bookings(_staged(spark, data_dir))


def recognize_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.publish_revenue_schedule(_staged(spark, data_dir), LAST_OBSERVED_MONTH)


def account_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_survival_curve(_known_fact(spark, data_dir), LAST_OBSERVED_MONTH)


def account_movement_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_movement_patterns(_known_fact(spark, data_dir), LAST_OBSERVED_MONTH)


def arr_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.arr_concentration(_known_fact(spark, data_dir), LAST_OBSERVED_MONTH)


def distinct_accounts_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    sketches = accounts.monthly_account_sketches(_known_fact(spark, data_dir), LAST_OBSERVED_MONTH)
    return accounts.distinct_accounts_any_period(publishing.publish_account_sketches(sketches))


def expected_account_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.expected_account_value(_known_fact(spark, data_dir), LAST_OBSERVED_MONTH)


# -- checks, audits and profiles -------------------------------------------


def duplicate_subscription_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_staged(spark, data_dir), "subscription_id")


def duplicate_account_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_combination(_staged(spark, data_dir), ["account_id", "product_line"])


def unaccepted_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(_staged(spark, data_dir), "product_line", ["Desktop", "Verify", "Web"])


def unaccepted_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(_staged(spark, data_dir), "status", ["active", "expired"])


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_counts(quality.quarantine_subscriptions(_raw(spark, data_dir)))


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.staging_reconciliation(_raw(spark, data_dir))


def exact_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.exact_duplicate_records(_raw(spark, data_dir))


def conflicting_subscription_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.conflicting_subscription_versions(_raw(spark, data_dir))


def accounts_by_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.accounts_by_record_count(_raw(spark, data_dir))


def approx_distinct_subscription_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_subscription_ids(_raw(spark, data_dir))


def run_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = revenue_check_tables(_raw(spark, data_dir), materialize=lambda df: stored(df, "account-changes"))
    return run_checks(tables, read_check_suite(spark, data_dir))


# -- publishing jobs -------------------------------------------------------


def audit_inverted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.store_audit(_raw(spark, data_dir), quality.VALID_DATES_RULE)


def audit_negative_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.store_audit(_raw(spark, data_dir), quality.NON_NEGATIVE_ARR_RULE)


def quarantine_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.publish_quarantine(_raw(spark, data_dir))


def quarantine_with_deal_close_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = (*quality.DEFAULT_AUDIT_RULES, quality.DEAL_CLOSE_BEFORE_START_RULE)
    return publishing.publish_quarantine(_raw(spark, data_dir), rules)


def build_revenue_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.build_revenue_tables(_raw(spark, data_dir), read_check_suite(spark, data_dir))


def stored_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.store_check_failures(_raw(spark, data_dir), read_check_suite(spark, data_dir))


def merge_subscription_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.publish_merged_records(
        _raw(spark, data_dir), read_subscription_updates(spark, data_dir)
    )


def read_subscription_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored export lines back as CSV files, then load them typed."""
    out = new_work_dir(spark, "csv-exports")
    csv_files.write_csv_exports(read_subscription_files(spark, data_dir), out)
    return csv_files.read_subscription_csv(spark, out)


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.publish_history(_raw(spark, data_dir), read_subscription_updates(spark, data_dir))


def subscription_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.subscription_state_as_of(_raw(spark, data_dir), read_subscription_updates(spark, data_dir))


def arr_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.arr_restatements(_raw(spark, data_dir), read_subscription_updates(spark, data_dir))


def publish_clean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of records, CSV exports and change feed, in a database of its own."""
    exports = read_subscription_csv(spark, data_dir).select(*RAW_COLUMNS)
    records = _raw(spark, data_dir).select(*RAW_COLUMNS).unionByName(exports)
    return publishing.publish_clean_revenue(
        records, read_subscription_updates(spark, data_dir), read_check_suite(spark, data_dir), "clean_revenue", "clean_revenue_audit"
    )


# -- streaming jobs over the change feed -------------------------------------


def _stream_paths(spark: SparkSession, name: str) -> updates_stream.StreamPaths:
    root = new_work_dir(spark, name)
    return updates_stream.StreamPaths(sink=f"{root}/out", checkpoint=f"{root}/checkpoint")


def stream_dedup_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates_stream.stream_dedup_updates(spark, data_dir, _stream_paths(spark, "stream-dedup"))


def stream_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates_stream.stream_late_updates(spark, data_dir, _stream_paths(spark, "stream-late"))


def stream_stage_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates_stream.stream_stage_updates(spark, data_dir, _stream_paths(spark, "stream-stage"))


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates_stream.stream_quarantine_counts(spark, data_dir, _stream_paths(spark, "stream-quarantine"))


def stream_updates_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates_stream.stream_updates_per_day(spark, data_dir, _stream_paths(spark, "stream-per-day"))


def stream_late_update_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates_stream.stream_late_update_windows(spark, data_dir, _stream_paths(spark, "stream-windows"))


def stream_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates_stream.stream_subscription_state(spark, data_dir, _stream_paths(spark, "stream-state"))


def overdue_renewal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_renewal_alerts(spark, _raw(spark, data_dir), data_dir, _stream_paths(spark, "renewal-alerts"))


def stream_monthly_arr_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates_stream.stream_monthly_arr_fact(
        spark, _raw(spark, data_dir), data_dir, _stream_paths(spark, "stream-fact"), STREAM_DATABASE
    )


def refresh_changed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored fact with the records and the change feed; only the first run builds all of it."""
    return refresh.refresh_changed_accounts(_raw(spark, data_dir), read_subscription_updates(spark, data_dir), REFRESH_DATABASE)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return chains.renewal_chains(_staged(spark, data_dir))


def fact_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_violations(_fact(spark, data_dir))


# -- predictive reports ------------------------------------------------------


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_risk_scores(_known_fact(spark, data_dir), CAPTURED)


def arr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.arr_forecast(_known_fact(spark, data_dir), CAPTURED)
