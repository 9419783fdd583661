"""All declared checks on made-up periods with known defects, and the audit tables that a run stores."""

from datetime import date

import pytest

from arrlens.operators.checks import load_checks, revenue_check_tables, run_checks, violations, with_failed_checks
from arrlens.operators.sweep import dealt
from arrlens.sources.schemas import RAW_SUBSCRIPTION_SCHEMA
from arrlens.sources.tables import read_check_suite
from tests.plans import steps


@pytest.fixture(scope="module")
def defective(spark):
    """Six made-up periods: a repeated id, an unknown product, a null status, swapped dates and a negative ARR."""
    day, end = date(2024, 1, 1), date(2024, 3, 31)
    rows = [
        (1, "a", 1, day, "Web", "active", day, end, 100.0),
        (1, "a", 1, day, "Web", "active", day, end, 150.0),
        (2, "b", 1, day, "Mobile", "active", day, end, 50.0),
        (3, "c", None, day, "Web", None, day, end, 0.0),
        (4, "d", 1, day, "Web", "active", end, day, 70.0),
        (5, "e", 1, day, "Web", "active", day, end, -1.0),
    ]
    return spark.createDataFrame(rows, RAW_SUBSCRIPTION_SCHEMA)


def test_every_declared_check_counts_known_failures(spark, defective, sf0001):
    suite = read_check_suite(spark, sf0001)
    report = run_checks(revenue_check_tables(defective), suite).collect()
    assert len(report) == 38
    found = {(r.check_id, r.failures, r.status) for r in report if r.failures}
    by_id = {c.check_id: c for c in load_checks(suite)}
    assert {(by_id[i].target_table, by_id[i].check_kind, by_id[i].columns[0], n, status) for i, n, status in found} == {
        ("staged", "not_null", "subscription_quantity", 1, "error"),
        ("staged", "not_null", "status", 1, "error"),
        ("staged", "unique", "subscription_id", 1, "error"),
        ("staged", "accepted_values", "product_line", 1, "error"),
        ("subscription_months", "unique_combination", "subscription_id", 2, "error"),
        ("raw", "audit", "subscription_start_date", 1, "warn"),
        ("raw", "audit", "subscription_arr_usd", 1, "warn"),
    }


def test_looking_for_repeated_keys_shuffles_no_months(spark, defective, sf0001):
    unique = read_check_suite(spark, sf0001).where("check_kind = 'unique_combination' and target_table = 'subscription_months'")
    plan = steps(violations(revenue_check_tables(defective), load_checks(unique)))
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_records_dealt_by_id_are_judged_without_another_shuffle(spark, defective, sf0001):
    checks = load_checks(read_check_suite(spark, sf0001).where("target_table = 'staged'"))
    staged = dealt(revenue_check_tables(defective)["staged"], "subscription_id").distinct()
    judged = with_failed_checks(staged, checks)
    assert steps(judged).count("Exchange") == 1
    assert {r.subscription_id for r in judged.where("array_contains(failed_checks, 'unique_staged_subscription_id')").collect()} == {"a"}
