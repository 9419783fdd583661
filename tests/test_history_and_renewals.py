"""Versions, restatements, renewal rates and the gated build, against plain Python over small tables."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrlens.operators.changes import merge_subscription_updates
from arrlens.operators.checks import revenue_check_tables, run_checks
from arrlens.operators.staging import stage_subscriptions
from arrlens.plans import jobs
from arrlens.sources.schemas import RAW_COLUMNS
from arrlens.sources.tables import read_check_suite, read_subscription_records, read_subscription_updates


def money(value):
    return Decimal(str(round(value, 4)))


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_current_versions_are_the_merged_records(spark, folder):
    history = jobs.subscription_history(spark, folder)
    merged = merge_subscription_updates(read_subscription_records(spark, folder), read_subscription_updates(spark, folder))
    current = history.where("is_current").select(*RAW_COLUMNS)
    assert sorted(map(str, current.distinct().collect())) == sorted(map(str, merged.distinct().collect()))
    updates = read_subscription_updates(spark, folder).where("change_type != 'delete'").select("update_id").distinct()
    assert history.where("update_id IS NOT NULL").count() == updates.count()
    assert history.where("valid_to < valid_from OR is_current != (valid_to IS NULL)").count() == 0


def monthly_arr(staged, last):
    totals = defaultdict(Decimal)
    for r in staged.where("account_id IS NOT NULL").select("account_id", "start_date", "end_date", "arr_usd").collect():
        month = r.start_date.replace(day=1)
        while month < last:
            following = (month + timedelta(days=32)).replace(day=1)
            if following - timedelta(days=1) > r.end_date:
                break
            totals[r.account_id, month] += money(r.arr_usd)
            month = following
    return totals


def test_restatements_are_the_differences_between_closes(spark, folder):
    records, updates = read_subscription_records(spark, folder), read_subscription_updates(spark, folder)
    month = F.trunc("received_at", "month")
    closes = [r[0] for r in updates.select(month).distinct().orderBy(month).collect()]
    before, expected = monthly_arr(stage_subscriptions(records), closes[-1]), {}
    for close in closes:
        after = monthly_arr(stage_subscriptions(merge_subscription_updates(records, updates.where(month <= close))), closes[-1])
        rows = defaultdict(lambda: [Decimal(0)] * 4 + [0])
        for account, m in before.keys() | after.keys():
            old, new = before.get((account, m), Decimal(0)), after.get((account, m), Decimal(0))
            previous, up, down, restated, n = rows[m]
            rows[m] = [previous + old, up + max(new - old, 0), down + min(new - old, 0), restated + new, n + (new != old)]
        expected |= {(close, m): tuple(map(float, r)) for m, r in rows.items() if m < close and r[4]}
        before = after
    got = {(r[0], r[1]): tuple(map(float, r[2:])) for r in jobs.arr_restatements(spark, folder).collect()}
    assert got == expected


def test_renewal_rates_match_a_count_by_hand(spark, folder):
    due, follow = defaultdict(Decimal), defaultdict(Decimal)
    for r in stage_subscriptions(read_subscription_records(spark, folder)).where("account_id IS NOT NULL").collect():
        due[r.account_id, r.product_line, r.end_date] += money(r.arr_usd)
        follow[r.account_id, r.product_line, r.start_date - timedelta(days=1)] += money(r.arr_usd)
    expected = defaultdict(lambda: [Decimal(0)] * 3)
    for key, owed in due.items():
        if key[2] <= date(2026, 6, 30):
            then = follow.get(key, Decimal(0))
            total = expected[key[2].replace(day=1), key[1]]
            total[0] += owed
            total[1] += min(owed, then)
            total[2] += max(then - owed, 0) if owed else 0
    got = {(r.end_month, r.product_line): r for r in jobs.renewal_rates(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, (owed, renewed, expansion) in expected.items():
        r = got[key]
        assert (r.due_arr, r.renewed_arr, r.expansion_arr, r.lapsed_arr) == tuple(map(float, (owed, renewed, expansion, owed - renewed)))
        assert r.renewal_rate == (pytest.approx(float(renewed / owed)) if owed else None)


def test_the_clean_build_passes_every_check_and_accounts_for_every_row(spark, folder):
    fact = jobs.publish_clean_revenue(spark, folder)
    assert fact.count() > 0 and fact.where("account_id IS NULL").count() == 0
    exports = jobs.read_subscription_csv(spark, folder).select(*RAW_COLUMNS)
    records = read_subscription_records(spark, folder).select(*RAW_COLUMNS).unionByName(exports)
    staged = stage_subscriptions(merge_subscription_updates(records, read_subscription_updates(spark, folder))).distinct()
    held = spark.table("clean_revenue_audit.held_back_subscriptions")
    kept = staged.exceptAll(held.select(*staged.columns))
    assert kept.count() + held.count() == staged.count()
    report = run_checks(revenue_check_tables(records, staged=kept), read_check_suite(spark, folder).where("severity = 'error'"))
    assert report.where("failures > 0").count() == 0
    rebuilt = revenue_check_tables(records, staged=kept)["fact"]
    assert sorted(map(str, fact.collect())) == sorted(map(str, rebuilt.collect()))
