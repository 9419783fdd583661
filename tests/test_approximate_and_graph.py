"""Approximate reports against exact counts, renewal chains against a
union-find, and the CSV export reader against Python's csv module."""

import csv
import datetime as dt
import io
import math

from pyspark.sql import functions as F

from arrlens.plans import jobs
from arrlens.operators.chains import distinct_periods
from arrlens.operators.reports import known_accounts
from arrlens.operators.staging import stage_subscriptions
from arrlens.sources.tables import read_subscription_files, read_subscription_records


def test_approx_active_accounts_within_five_percent(spark, sf0001):
    est = {r.date_month: r.active_accounts_estimate for r in jobs.approx_active_accounts_by_month(spark, sf0001).collect()}
    fact = known_accounts(jobs._fact(spark, sf0001)).where("is_active")
    exact = {r.date_month: r.n for r in fact.groupBy("date_month").agg(F.countDistinct("account_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_percentiles_are_values_near_the_rank(spark, sf0001):
    out = {r.date_month: r for r in jobs.approx_arr_percentiles_by_month(spark, sf0001).collect()}
    fact = known_accounts(jobs._fact(spark, sf0001)).where("is_active")
    values = {}
    for r in fact.select("date_month", "monthly_arr").collect():
        values.setdefault(r.date_month, []).append(r.monthly_arr)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        row = out[month]
        assert row.active_accounts == n
        assert row.p50_arr <= row.p90_arr <= row.p99_arr
        for q, v in ((0.5, row.p50_arr), (0.9, row.p90_arr), (0.99, row.p99_arr)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_ids_within_two_percent(spark, sf0001):
    row = jobs.approx_distinct_subscription_ids(spark, sf0001).first()
    raw = read_subscription_records(spark, sf0001)
    assert row.raw_rows == raw.count()
    exact = raw.select(F.countDistinct("subscription_id")).first()[0]
    assert abs(row.distinct_ids_estimate - exact) <= 0.02 * exact


def test_renewal_chains_match_union_find(spark, sf0001):
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.renewal_chains(spark, sf0001).collect()}
    periods = [tuple(r) for r in distinct_periods(stage_subscriptions(read_subscription_records(spark, sf0001))).collect()]
    parent = {p: p for p in periods}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    starting = {}
    for p in periods:
        starting.setdefault((p[0], p[1], p[2]), []).append(p)
    for p in periods:
        for q in starting.get((p[0], p[1], p[3] + dt.timedelta(days=1)), []):
            parent[find(p)] = find(q)
    groups = {}
    for p in periods:
        groups.setdefault(find(p), []).append(p)
    expected = {}
    for members in groups.values():
        start, end = min(m[2] for m in members), max(m[3] for m in members)
        for m in members:
            expected[m] = (start, end, len(members))
    assert got == expected


def test_csv_exports_round_trip(spark, sf0001):
    got = {(r.file_name, r.line_no): r for r in jobs.read_subscription_csv(spark, sf0001).collect()}
    lines = read_subscription_files(spark, sf0001).orderBy("file_name", "line_no").collect()
    headers = {r.file_name: next(csv.reader(io.StringIO(r.line))) for r in lines if r.line_no == 1}
    expected = 0
    for r in lines:
        if r.line_no == 1 or r.line == "":
            continue
        expected += 1
        fields = dict(zip(headers[r.file_name], next(csv.reader(io.StringIO(r.line)))))
        row = got[(r.file_name, r.line_no)]
        assert row.subscription_id == (fields["subscription_id"] or None)
        arr_text = fields["subscription_arr_usd"]
        assert row.subscription_arr_usd == (float(arr_text) if arr_text else None)
        acct = fields["account_id"]
        assert row.account_id == (int(acct) if acct else None)
    assert len(got) == expected
