"""Account values, distinct accounts and stored tables, against plain Python."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from arrlens.functions.columns import format_usd
from arrlens.operators import accounts
from arrlens.operators.models import arr_forecast
from arrlens.operators.quality import union_quarantine
from arrlens.plans import jobs

LAST = date(2026, 6, 1)


def months_between(a, b):
    return 12 * (b.year - a.year) + b.month - a.month


@pytest.fixture(params=["sf0001", "odd_dir"])
def paying(spark, request):
    """Folder, and the ARR of each account by paying month."""
    folder = request.getfixturevalue(request.param)
    found = defaultdict(dict)
    for r in jobs._known_fact(spark, folder).where("is_active").collect():
        if r.date_month <= LAST:
            found[r.account_id][months_between(r.date_month, LAST)] = r.monthly_arr
    return folder, found


def test_distinct_accounts_of_every_span(spark, paying):
    folder, found = paying
    rows = {(months_between(r.from_month, LAST), months_between(r.to_month, LAST)): r.accounts_estimate for r in jobs.distinct_accounts_any_period(spark, folder).collect()}
    ends = [m for months in found.values() for m in months]
    assert rows.keys() == {(a, b) for a in range(min(ends), max(ends) + 1) for b in range(min(ends), a + 1)}
    for (a, b), estimate in list(rows.items())[::17]:
        exact = sum(any(b <= m <= a for m in months) for months in found.values())
        assert abs(estimate - exact) <= 0.05 * exact


def test_months_without_accounts_count_none(spark):
    rows = [(1, date(2020, 1, 1), True), (2, date(2020, 1, 1), True), (1, date(2020, 4, 1), True), (3, date(2020, 3, 1), False)]
    fact = spark.createDataFrame(rows, "account_id int, date_month date, is_active boolean")
    got = accounts.distinct_accounts_any_period(accounts.monthly_account_sketches(fact, LAST)).collect()
    assert {(r.from_month.month, r.to_month.month): r.accounts_estimate for r in got} == {
        (1, 1): 2, (1, 2): 2, (1, 3): 2, (1, 4): 2, (2, 2): 0, (2, 3): 0, (2, 4): 1, (3, 3): 0, (3, 4): 1, (4, 4): 1,
    }
    assert accounts.distinct_accounts_any_period(accounts.monthly_account_sketches(fact.limit(0), LAST)).count() == 0


def state(arr):
    return "none" if arr == 0 else "small" if arr < 1000 else "medium" if arr < 10_000 else "large" if arr < 100_000 else "top"


def test_values_satisfy_their_equation(spark, paying):
    folder, found = paying
    moves, arr = defaultdict(lambda: defaultdict(int)), defaultdict(list)
    for months in found.values():
        series = [months.get(m, 0) for m in range(max(months), -1, -1)]
        for a, b in zip(series, series[1:] + [None], strict=True):
            arr[state(a)].append(a)
            if b is not None:
                moves[state(a)][state(b)] += 1
    got = jobs.expected_account_value(spark, folder).collect()
    assert {r.account_id: (r.monthly_arr, r.arr_state) for r in got} == {a: (m[0], state(m[0])) for a, m in found.items() if 0 in m}
    values = {s: 0.0 for s in arr}
    for _ in range(3000):  # by repeated substitution
        values = {
            s: np.mean(arr[s]) / 12 + sum(n * values[t] for t, n in (moves[s] or {s: 1}).items()) / max(1, sum(moves[s].values())) / 1.01 for s in arr
        }
    for r in got:
        assert r.expected_value == pytest.approx(values[r.arr_state], rel=1e-6)


def test_a_state_first_seen_in_the_last_month_stays():
    values = accounts.state_values({"small": 2, "top": 1}, {"small": 24.0, "top": 1200.0}, {("small", "small"): 1})
    assert values == pytest.approx({"small": 101.0, "top": 10_100.0})


def test_dollar_text(spark):
    amounts = [(-5.0, "$-5.00"), (None, None), (0.005, "$0.01"), (2.675, "$2.67"), (1234567890.5, "$1,234,567,890.50"), (999.999, "$1,000.00"), (0.0, "$0.00")]
    rows = spark.createDataFrame(amounts, "amount double, text string").select(format_usd("amount").alias("got"), "text").collect()
    assert [r.got for r in rows] == [r.text for r in rows]


def test_an_empty_quarantine_has_typed_columns(spark):
    found = union_quarantine({}, spark)
    assert found.count() == 0
    assert [f"{f.name} {f.dataType.simpleString()}" for f in found.schema] == [
        "quarantine_reason string", "account_id int", "subscription_id string", "subscription_quantity int", "deal_close_date date", "start_date date",
        "end_date date", "product_line string", "status string", "arr_usd double",
    ]


def test_forecast_keeps_contracts_and_renews_the_rest(spark):
    """Made-up accounts: one pays on and is signed until July, one left in January."""
    rows = [(1, m, 100.0) for m in range(14)] + [(2, m, 100.0) for m in range(7)]
    fact = spark.createDataFrame([(a, date(2025 + (5 + m) // 12, (5 + m) % 12 + 1, 1), x) for a, m, x in rows], "account_id int, date_month date, monthly_arr double")
    retention = (12 + 6) / (12 + 7)
    got = {(r.account_id, r.date_month.month): (r.contracted_arr, r.forecast_arr) for r in arr_forecast(fact, date(2026, 6, 30), 2).collect()}
    expected = {7: (100.0, 100.0), 8: (0.0, 100 * retention**2)}
    assert got == {(a, m): pytest.approx(x) for a in (1, None) for m, x in expected.items()}
