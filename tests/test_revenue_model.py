"""Boundary cases of the ARR model on rows built here, and the step-by-step
operators against the sweep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arrlens.operators import arr, calendar, quality, staging
from arrlens.sources.schemas import RAW_SUBSCRIPTION_SCHEMA
from arrlens.sources.tables import read_subscription_records
from tests.plans import steps


def d(month, day):
    return dt.date(2024, month, day)


# (account, start, end, arr, quantity); ids are made distinct below.
BOUNDARY_PERIODS = [
    (1, d(1, 15), d(3, 8), 100.0, 1),
    (2, d(1, 1), d(1, 31), 100.0, 1),
    (2, d(4, 1), d(4, 30), 50.0, 1),
    (3, d(1, 1), d(2, 29), 1e-9, 1),
    (3, d(2, 1), d(2, 29), 80.0, 1),
    (4, d(1, 1), d(3, 31), 100.0, 1),
    (4, d(2, 1), d(2, 29), 40.0, 10),
    (5, d(2, 5), d(2, 20), 70.0, 1),
    (6, d(1, 1), d(1, 31), 0.1, 1),
    (6, d(1, 1), d(1, 31), 0.2, 1),
    (6, d(2, 1), d(2, 29), 0.3, 1),
    (7, d(1, 1), d(1, 31), 0.001, 1),
    (8, d(3, 1), d(1, 1), -5.0, 1),
    (9, d(1, 1), d(3, 31), None, 1),
    (10, d(5, 1), d(6, 30), 10.0, 1),
    (11, d(1, 1), d(1, 31), 60.0, 1),
    (11, d(1, 1), d(2, 29), 1e-9, 1),
    (12, d(3, 1), d(1, 1), 1e-9, 1),
]

EXPECTED_FACT = {
    (1, d(1, 1)): (100.0, "new"),
    (1, d(2, 1)): (100.0, "no_change"),
    (2, d(1, 1)): (100.0, "new"),
    (2, d(2, 1)): (0.0, "churn"),
    (2, d(3, 1)): (0.0, "no_change"),
    (2, d(4, 1)): (50.0, "reactivation"),
    (3, d(1, 1)): (0.0, "no_change"),
    (3, d(2, 1)): (80.0, "reactivation"),
    (4, d(1, 1)): (100.0, "new"),
    (4, d(2, 1)): (140.0, "upgrade"),
    (4, d(3, 1)): (100.0, "downgrade"),
    (6, d(1, 1)): (0.3, "new"),
    (6, d(2, 1)): (0.3, "no_change"),
    (7, d(1, 1)): (0.001, "new"),
    (10, d(5, 1)): (10.0, "new"),
    (11, d(1, 1)): (60.0, "new"),
    (11, d(2, 1)): (0.0, "churn"),
}


@pytest.fixture(scope="module")
def boundary_raw(spark):
    rows = [
        (acct, f"sub-{i:02d}", qty, start, "Desktop", "active", start, end, value)
        for i, (acct, start, end, value, qty) in enumerate(BOUNDARY_PERIODS)
    ]
    return spark.createDataFrame(rows, RAW_SUBSCRIPTION_SCHEMA)


def test_boundary_fact(boundary_raw):
    fact = arr.monthly_arr_fact(staging.stage_subscriptions(boundary_raw)).collect()
    got = {(r.account_id, r.date_month): (r.monthly_arr, r.change_category) for r in fact}
    assert got == EXPECTED_FACT


def test_boundary_counts(boundary_raw):
    staged = staging.stage_subscriptions(boundary_raw)
    assert staged.count() == 15
    assert calendar.subscription_months(staged).count() == 19
    reasons = sorted(r.quarantine_reason for r in quality.quarantine_subscriptions(boundary_raw).collect())
    assert reasons == [
        "assert_no_negative_arr",
        "assert_valid_subscription_dates",
        "assert_valid_subscription_dates",
    ]
    free = quality.quarantine_subscriptions(boundary_raw).where(F.col("account_id") == 12).first()
    assert free.arr_usd == 1e-9


def test_end_month_kept_on_request(boundary_raw):
    fact = arr.monthly_arr_fact(staging.stage_subscriptions(boundary_raw), include_end_month=True)
    june = fact.where((F.col("account_id") == 10) & (F.col("date_month") == d(6, 1))).collect()
    assert [(r.monthly_arr, r.change_category) for r in june] == [(10.0, "no_change")]


def test_empty_input_gives_empty_outputs(spark):
    raw = spark.createDataFrame([], RAW_SUBSCRIPTION_SCHEMA)
    staged = staging.stage_subscriptions(raw)
    assert arr.monthly_arr_fact(staged).count() == 0
    assert calendar.month_spine(staged).count() == 0
    bounds = calendar.spine_bounds(staged).collect()
    assert len(bounds) == 1 and bounds[0].spine_start is None


def test_step_by_step_equals_sweep(spark, sf0001):
    from arrlens.sources.tables import read_subscription_records

    staged = staging.stage_subscriptions(read_subscription_records(spark, sf0001))
    totals = arr.sum_monthly_arr(calendar.subscription_months(staged))
    filled = arr.fill_gaps_from_totals(totals)
    steps = arr.fact_from_account_series(arr.add_previous_month_arr(filled))
    sweep = arr.monthly_arr_fact(staged)
    assert steps.exceptAll(sweep).count() == 0
    assert sweep.exceptAll(steps).count() == 0
    spine = arr.expand_account_bounds(arr.account_bounds_from_totals(totals))
    assert spine.exceptAll(arr.account_month_spine(staged)).count() == 0


def test_fact_laws(spark, sf0001):
    from arrlens.operators.reports import known_accounts
    from arrlens.sources.tables import read_subscription_records

    fact = known_accounts(arr.monthly_arr_fact(staging.stage_subscriptions(read_subscription_records(spark, sf0001))))
    per_account = fact.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.months_between(F.max("date_month"), F.min("date_month")).alias("span"),
        F.sum(F.col("arr_change").cast("decimal(18,4)")).alias("changes"),
        F.max_by(F.col("monthly_arr").cast("decimal(18,4)"), "date_month").alias("last"),
        F.count_if(F.col("change_category") == "new").alias("news"),
    )
    assert per_account.where(F.col("n") != F.col("span") + 1).count() == 0
    assert per_account.where(F.col("changes") != F.col("last")).count() == 0
    assert per_account.where(F.col("news") > 1).count() == 0


def test_expanded_months_stay_dealt_over_all_tasks(spark, sf0001):
    series = arr.account_series(staging.stage_subscriptions(read_subscription_records(spark, sf0001)))
    months = series.groupBy(F.spark_partition_id()).count().collect()
    assert len(months) == int(spark.conf.get("spark.sql.shuffle.partitions"))
