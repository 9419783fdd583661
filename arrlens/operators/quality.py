"""Audit rules, quarantine and declared data-quality checks.

A check returns its violations as a DataFrame; zero rows is a pass.  When a
whole suite runs, the row-level checks of a table (not null, expression,
audit) are fused into one aggregate pass over that table, and each
key-style check (unique, unique combination, accepted values) is one
grouped count with map-side combining.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrlens.operators.staging import cast_subscriptions, typed_columns
from arrlens.sources.schemas import QUARANTINE_SCHEMA, TYPED_COLUMNS


@dataclass(frozen=True)
class AuditRule:
    """A rule on raw records; ``condition`` (SQL over raw column names) marks a
    failing row.  A null condition is not a failure."""

    name: str
    condition: str
    severity: str = "warn"


# The two audit rules of the revenue job, by their rule names.
VALID_DATES_RULE = AuditRule(
    "assert_valid_subscription_dates", "subscription_start_date > subscription_end_date"
)
NON_NEGATIVE_ARR_RULE = AuditRule("assert_no_negative_arr", "subscription_arr_usd < 0")
DEFAULT_AUDIT_RULES: tuple[AuditRule, ...] = (VALID_DATES_RULE, NON_NEGATIVE_ARR_RULE)

# An optional rule callers can add: deals closed after the period started.
DEAL_CLOSE_BEFORE_START_RULE = AuditRule(
    "assert_deal_close_before_start", "subscription_deal_close_date > subscription_start_date"
)


def audit_failures(raw: DataFrame, rule: AuditRule) -> DataFrame:
    """Raw records failing ``rule``, typed and renamed, ARR left raw."""
    return cast_subscriptions(raw.where(F.expr(rule.condition)))


def audit_inverted_dates(raw: DataFrame) -> DataFrame:
    """Records whose start date lies after their end date (severity warn)."""
    return audit_failures(raw, VALID_DATES_RULE)


def audit_negative_arr(raw: DataFrame) -> DataFrame:
    """Records with negative ARR (severity warn)."""
    return audit_failures(raw, NON_NEGATIVE_ARR_RULE)


def quarantine_subscriptions(raw: DataFrame, rules: Sequence[AuditRule] = DEFAULT_AUDIT_RULES) -> DataFrame:
    """Raw records breaking any rule, once per broken rule, tagged with its name.

    One scan evaluates every rule: each failing row carries the array of rule
    names it broke and is exploded over it.  ARR is never normalised here.
    """
    if not rules:
        return empty_quarantine(raw.sparkSession)
    conditions = [F.coalesce(F.expr(r.condition), F.lit(False)) for r in rules]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(r.name)) for r, c in zip(rules, conditions)]),
        lambda x: x.isNotNull(),
    )
    failing = raw.where(reduce(lambda a, b: a | b, conditions))
    return failing.select(F.explode(reasons).alias("quarantine_reason"), *typed_columns())


def empty_quarantine(spark: SparkSession) -> DataFrame:
    """Zero rows with the ten typed quarantine columns."""
    return spark.createDataFrame([], QUARANTINE_SCHEMA)


def union_quarantine(failures: Mapping[str, DataFrame], spark: SparkSession | None = None) -> DataFrame:
    """Union all of typed rule failures, each tagged with its rule name (no de-duplication)."""
    if not failures:
        if spark is None:
            raise ValueError("an empty quarantine needs a SparkSession")
        return empty_quarantine(spark)
    parts = [
        df.select(F.lit(name).alias("quarantine_reason"), *TYPED_COLUMNS) for name, df in failures.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Records per quarantine reason, largest first."""
    return (
        quarantine.groupBy("quarantine_reason")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), "quarantine_reason")
    )


# ---------------------------------------------------------------------------
# Declared checks


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples occurring more than once (nulls group together), with counts."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Non-null values outside the accepted list (exact text), with their counts."""
    values = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(F.col(column).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def predicate_fails(predicate: str) -> Column:
    """True where ``predicate`` is false; a null predicate passes."""
    return ~F.coalesce(F.expr(predicate), F.lit(True))


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows where ``predicate`` is false (null passes)."""
    return df.where(predicate_fails(predicate))


def fact_violations(fact: DataFrame) -> DataFrame:
    """Accounts whose fact rows break a law of the fact table, one row for each law broken.

    ``non_contiguous``: months are left out or repeated; ``change_sum``: the
    changes don't add up to the last month's ARR; ``many_new``: more than one
    row is new; ``bad_previous``: a previous ARR isn't that of the month before.
    """
    by_month = Window.partitionBy("account_id").orderBy("date_month")
    before = F.lag("date_month").over(by_month)
    rows = fact.where(F.col("account_id").isNotNull()).select(
        "*",
        (before.isNotNull() & (F.add_months(before, 1) != F.col("date_month"))).alias("gap"),
        (F.col("previous_month_arr") != F.coalesce(F.lag("monthly_arr").over(by_month), F.lit(0.0))).alias("wrong"),
    )
    last = F.max_by("monthly_arr", "date_month")
    laws = {
        "non_contiguous": F.max("gap"),
        "change_sum": F.abs(F.sum("arr_change") - last) > 0.00005,
        "many_new": F.count_if(F.col("change_category") == "new") > 1,
        "bad_previous": F.max("wrong"),
    }
    broken = F.array_compact(F.array(*(F.when(law, F.lit(name)) for name, law in laws.items())))
    return rows.groupBy("account_id").agg(broken.alias("broken")).select("account_id", F.explode("broken").alias("violation"))
