"""Running a declared check suite over the tables of the revenue model.

The suite is configuration (one row per check, a few dozen rows), so it is
collected to build the check expressions; the tables themselves are only
ever aggregated on the cluster.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrlens.operators.arr import account_change_points, fact_from_series
from arrlens.operators.calendar import month_spine, subscription_months
from arrlens.operators.quality import (
    check_accepted_values,
    check_not_null,
    check_unique,
    check_unique_combination,
    predicate_fails,
)
from arrlens.operators.staging import cast_subscriptions, stage_subscriptions
from arrlens.operators.sweep import dealt, month_series

ROW_KINDS = ("not_null", "expression", "audit")


@dataclass(frozen=True)
class Check:
    check_id: int
    check_name: str
    target_table: str
    check_kind: str
    columns: tuple[str, ...]
    accepted_values: tuple[str, ...] | None
    predicate: str | None
    severity: str


def load_checks(check_suite: DataFrame) -> list[Check]:
    """The declared checks, ordered by id."""
    rows = check_suite.orderBy("check_id").collect()
    return [
        Check(
            int(r.check_id),
            r.check_name,
            r.target_table,
            r.check_kind,
            tuple(r.columns or ()),
            tuple(r.accepted_values) if r.accepted_values is not None else None,
            r.predicate,
            r.severity,
        )
        for r in rows
    ]


def revenue_check_tables(
    raw: DataFrame,
    include_end_month: bool = False,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    staged: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The six tables the revenue suite targets, all built from the raw records.

    ``staged`` is given where rows were taken out of the staged records.
    Staged rows with a null account form one account of their own here.
    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the
    months in which accounts change, from which both the account-month and the
    fact table are expanded, so a job running many checks computes them once.

    Where looking for repeated keys would shuffle every month, a second entry
    ``<table>_by_key`` has the same rows with equal keys already in one task.
    """
    staged = stage_subscriptions(raw) if staged is None else staged
    points = account_change_points(staged, include_end_month)
    by_account = points
    if materialize is not None:
        points = materialize(points)
        by_account = dealt(points, "account_id")
    series = month_series(points, ["account_id"], ["arr"])
    series_by_key = month_series(by_account, ["account_id"], ["arr"])
    return {
        "raw": raw,
        "staged": staged,
        "spine": month_spine(staged, include_end_month),
        "subscription_months": subscription_months(staged, include_end_month),
        "subscription_months_by_key": subscription_months(dealt(staged, "subscription_id"), include_end_month, staged),
        "account_months": _account_months(series),
        "account_months_by_key": _account_months(series_by_key),
        "fact": fact_from_series(series),
        "fact_by_key": fact_from_series(series_by_key),
    }


def _account_months(series: DataFrame) -> DataFrame:
    return series.select(
        "account_id",
        "date_month",
        F.col("arr").cast("double").alias("monthly_arr"),
        F.col("first_month").alias("first_active_month"),
        F.col("prev_arr").cast("double").alias("previous_month_arr"),
    )


def _row_failure(check: Check) -> F.Column:
    if check.check_kind == "not_null":
        return F.col(check.columns[0]).isNull()
    return predicate_fails(check.predicate)


def check_failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """The violations of one check, in the shape its kind reports."""
    kind = check.check_kind
    if kind == "not_null":
        return check_not_null(df, check.columns[0])
    if kind == "unique":
        return check_unique(df, check.columns[0])
    if kind == "unique_combination":
        return check_unique_combination(df, list(check.columns))
    if kind == "accepted_values":
        return check_accepted_values(df, check.columns[0], check.accepted_values or ())
    if kind == "audit" and check.target_table == "raw":
        return cast_subscriptions(df.where(predicate_fails(check.predicate)))
    if kind in ("expression", "audit"):
        return df.where(predicate_fails(check.predicate))
    raise ValueError(f"unknown check kind {kind!r} in check {check.check_name}")


def _violations(df: DataFrame, by_key: DataFrame, checks: Sequence[Check]) -> list[DataFrame]:
    """(check_id, key, rows) of every check of one table.

    A row-level check has the null key.  A grouped check has one key for each
    repeated or unknown value, as text.  Each check for repeated keys groups
    ``by_key`` by its own columns; all others share one pass over ``df``, which
    only passes on what fails.
    """
    found, failing = [], []
    for c in checks:
        check_id = F.lit(c.check_id).cast("long").alias("check_id")
        key = F.array(*(F.col(name).cast("string") for name in c.columns)).alias("key")
        if c.check_kind in ROW_KINDS:
            failing.append((_row_failure(c), F.struct(check_id, F.lit(None).cast("array<string>").alias("key"))))
        elif c.check_kind == "accepted_values":
            unknown = F.col(c.columns[0]).isNotNull() & ~F.col(c.columns[0]).isin(list(c.accepted_values or ()))
            failing.append((unknown, F.struct(check_id, key)))
        elif c.check_kind == "unique":
            repeated = check_unique(by_key, c.columns[0]).withColumnRenamed("unique_field", c.columns[0])
            found.append(repeated.select(check_id, key, F.col("n_records").alias("rows")))
        elif c.check_kind == "unique_combination":
            found.append(check_unique_combination(by_key, c.columns).select(check_id, key, F.col("n_records").alias("rows")))
        else:
            raise ValueError(f"unknown check kind {c.check_kind!r} in check {c.check_name}")
    if failing:
        any_fails = reduce(Column.__or__, (F.coalesce(fails, F.lit(False)) for fails, _ in failing))
        marks = F.array_compact(F.array(*(F.when(fails, mark) for fails, mark in failing)))
        marked = df.where(any_fails).select(F.explode(marks).alias("mark"))
        found.append(marked.groupBy("mark.check_id", "mark.key").agg(F.count("*").alias("rows")))
    return found


def violations(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """(check_id, key, rows) of every check; ``_violations`` says what each table is passed over for."""
    by_table: dict[str, list[Check]] = defaultdict(list)
    for c in checks:
        if c.target_table not in tables:
            raise KeyError(f"check {c.check_name} targets unknown table {c.target_table!r}")
        by_table[c.target_table].append(c)
    found = (_violations(tables[name], tables.get(f"{name}_by_key", tables[name]), group) for name, group in by_table.items())
    return reduce(DataFrame.unionByName, (df for of_table in found for df in of_table))


def repeated_or_unknown(found: DataFrame, table: DataFrame, check: Check) -> DataFrame:
    """A grouped check's own rows among ``found`` violations, in the shape ``check_failing_rows`` gives."""
    names = {"unique": ["unique_field"], "accepted_values": ["value_field"]}.get(check.check_kind, check.columns)
    keys = [
        F.col("key")[i].cast(table.schema[column].dataType).alias(name)
        for i, (column, name) in enumerate(zip(check.columns, names))
    ]
    return found.where(F.col("check_id") == check.check_id).select(*keys, F.col("rows").alias("n_records"))


def failing_rows(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Rows failing any of these row-level checks, with the ids of those they fail, from one pass."""
    failed = F.array_compact(F.array(*(F.when(_row_failure(c), F.lit(c.check_id).cast("long")) for c in checks)))
    return table.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0)


def run_checks(tables: Mapping[str, DataFrame], check_suite: DataFrame) -> DataFrame:
    """One row per check: id, name, table, severity, failures and status."""
    return check_report(violations(tables, load_checks(check_suite)), check_suite)


def with_failed_checks(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Every row with the names of the checks it fails, repeated values included."""
    failed = []
    for c in checks:
        if c.check_kind in ROW_KINDS:
            fails = _row_failure(c)
        elif c.check_kind == "accepted_values":
            fails = F.col(c.columns[0]).isNotNull() & ~F.col(c.columns[0]).isin(list(c.accepted_values or ()))
        elif c.check_kind == "unique":
            # A null value counts as 0, so it never repeats.
            rows = rows.withColumn(f"rows_{c.check_id}", F.count(c.columns[0]).over(Window.partitionBy(c.columns[0])))
            fails = F.col(f"rows_{c.check_id}") > 1
        else:
            raise ValueError(f"check {c.check_name} of kind {c.check_kind!r} does not single out rows")
        failed.append(F.when(fails, F.lit(c.check_name)))
    counts = [f"rows_{c.check_id}" for c in checks if c.check_kind == "unique"]
    return rows.withColumn("failed_checks", F.array_compact(F.array(*failed))).drop(*counts)


def check_report(found: DataFrame, check_suite: DataFrame) -> DataFrame:
    """The report on ``found`` violations; a grouped check fails once per key.

    Status is ``pass`` with no failures, else the check's severity, so a
    ``warn`` check never blocks publishing and an ``error`` check does.
    """
    counts = found.groupBy("check_id").agg(F.sum(F.when(F.col("key").isNull(), F.col("rows")).otherwise(1)).alias("failures"))
    return (
        check_suite.select("check_id", "check_name", "target_table", "severity")
        .join(counts, "check_id", "left")
        .fillna(0, ["failures"])
        .select(
            "check_id",
            "check_name",
            "target_table",
            "severity",
            F.col("failures").cast("long").alias("failures"),
            F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
        )
    )
