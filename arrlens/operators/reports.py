"""Reporting queries over the fact table: timeline, KPIs, trend and movements.

Aggregates run on the cluster and return at most one row per month or
label; the latest month enters plans as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrlens.functions.columns import exact_money, format_usd, to_double
from arrlens.operators.calendar import calendar_months, missing_months
from arrlens.sources.schemas import FACT_COLUMNS


def known_accounts(fact: DataFrame) -> DataFrame:
    """Fact rows with an account id (rows of unattributed records are left out)."""
    return fact.where(F.col("account_id").isNotNull())


def latest_month_rows(fact: DataFrame) -> DataFrame:
    """Rows of the greatest month in the whole table (a contracted future month
    can be that month; no current date is used)."""
    latest = fact.select(F.max("date_month")).scalar()
    return fact.where(F.col("date_month") == latest)


def latest_arr_row(fact: DataFrame) -> DataFrame:
    """Top-1: the latest month's row with the lowest account id."""
    return latest_month_rows(fact).orderBy("account_id").limit(1)


def current_customers(fact: DataFrame) -> DataFrame:
    """Accounts with positive ARR in the latest month."""
    return latest_month_rows(fact).groupBy("date_month").agg(
        F.count_if(F.col("is_active")).cast("long").alias("current_customers")
    )


def current_arr(fact: DataFrame) -> DataFrame:
    """Total ARR over all accounts in the latest month."""
    return latest_month_rows(fact).groupBy("date_month").agg(
        to_double(F.sum(exact_money("monthly_arr"))).alias("current_arr")
    )


def current_arr_display(fact: DataFrame) -> DataFrame:
    """The headline ARR as dollar text, e.g. ``$12,345.60``."""
    return current_arr(fact).select("date_month", format_usd("current_arr").alias("current_arr_text"))


def arr_timeline(fact: DataFrame) -> DataFrame:
    """Every fact row's month, ARR and label, in month then account order."""
    return fact.orderBy("date_month", "account_id").select("date_month", "monthly_arr", "change_category")


def fact_by_month(fact: DataFrame) -> DataFrame:
    """All fact columns in month then account order (the dashboard feed)."""
    return fact.select(*FACT_COLUMNS).orderBy("date_month", "account_id")


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Exact total ARR per month present in the fact table."""
    return fact.groupBy("date_month").agg(F.sum(exact_money("monthly_arr")).alias("_total"))


def arr_trend(fact: DataFrame) -> DataFrame:
    """Total ARR per calendar month from the first to the last month, 0 where empty.

    Both sides of the join hold one row per month.
    """
    return (
        calendar_months(fact)
        .join(monthly_totals(fact), "date_month", "left")
        .select("date_month", to_double(F.coalesce("_total", F.lit(0))).alias("monthly_arr"))
        .orderBy("date_month")
    )


def fill_calendar_gaps(fact: DataFrame) -> DataFrame:
    """Fact rows plus a zero-ARR placeholder for each month without rows, by month."""
    gaps = missing_months(fact).select("date_month", F.lit(0.0).alias("monthly_arr"))
    return (
        fact.select(*FACT_COLUMNS)
        .unionByName(gaps, allowMissingColumns=True)
        .select(*FACT_COLUMNS)
        .orderBy("date_month")
    )


def change_category_counts(fact: DataFrame) -> DataFrame:
    """Account-months and exact ARR moved per movement label."""
    return fact.groupBy("change_category").agg(
        F.count(F.lit(1)).alias("account_months"),
        to_double(F.sum(exact_money("arr_change"))).alias("arr_change_total"),
    )


def arr_growth_by_month(fact: DataFrame) -> DataFrame:
    """Total ARR per month with its change and percentage growth.

    The window runs over the monthly trend, one row per calendar month, so a
    single ordered partition is bounded by the length of the calendar.
    """
    trend = arr_trend(fact).select("date_month", exact_money("monthly_arr").alias("total"))
    prev = F.coalesce(F.lag("total").over(Window.orderBy("date_month")), F.lit(0).cast("decimal(18,4)"))
    with_prev = trend.select("date_month", "total", prev.alias("prev"))
    change = F.col("total") - F.col("prev")
    return with_prev.select(
        "date_month",
        to_double("total").alias("total_arr"),
        to_double("prev").alias("previous_total_arr"),
        to_double(change).alias("total_change"),
        F.when(F.col("prev") == 0, F.lit(None).cast("double"))
        .otherwise(100.0 * to_double(change) / to_double("prev"))
        .alias("growth_pct"),
    )
