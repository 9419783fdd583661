"""The monthly ARR model: account-month totals, gap filling, previous month
and movement labels.

The production path is the interval sweep (see ``arrlens.operators.sweep``):
staged periods -> +/- ARR events -> exact decimal sums per (account, month)
-> running totals over each account's change points -> one row per account
and month.  It shuffles the raw data once, with map-side combining, and
never expands a period into its months.

The step-by-step operators (``account_bounds_from_totals``,
``expand_account_bounds``, ``fill_gaps_from_totals``,
``add_previous_month_arr``, ``classify_arr_change``) are kept as public
building blocks for callers that already hold the intermediate tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrlens.functions.columns import exact_money, to_double
from arrlens.operators.calendar import covered_months
from arrlens.operators.sweep import month_change_points, one_month, month_series
from arrlens.sources.schemas import FACT_COLUMNS

CHANGE_CATEGORIES = ["new", "upgrade", "downgrade", "churn", "reactivation", "no_change"]


def account_change_points(
    staged: DataFrame, include_end_month: bool = False, calendar_source: DataFrame | None = None, buckets: int = 1
) -> DataFrame:
    """Per account, the months where its live ARR changes (see the sweep module)."""
    lo, hi = covered_months(staged, include_end_month, calendar_source)
    return month_change_points(staged, ["account_id"], lo, hi, {"arr": exact_money("arr_usd")}, buckets)


def account_series(
    staged: DataFrame, include_end_month: bool = False, calendar_source: DataFrame | None = None, buckets: int = 1
) -> DataFrame:
    """Every account month from first to last live month, with decimal ``arr``,
    ``prev_arr``, ``live_periods``, ``first_month`` and ``last_month``."""
    points = account_change_points(staged, include_end_month, calendar_source, buckets)
    return month_series(points, ["account_id"], ["arr"])


def account_month_totals(staged: DataFrame, include_end_month: bool = False) -> DataFrame:
    """ARR per account and month over the periods live that month.

    Only months with at least one live period appear; free-only months have 0.
    """
    return account_series(staged, include_end_month).where(F.col("live_periods") > 0).select(
        "account_id", "date_month", to_double("arr").alias("monthly_arr")
    )


def account_bounds(staged: DataFrame, include_end_month: bool = False) -> DataFrame:
    """Each account's first and last month with any live period, free ones included."""
    points = account_change_points(staged, include_end_month)
    return points.where(F.col("date_month") == F.col("first_month")).select(
        "account_id",
        F.col("first_month").alias("first_active_month"),
        F.col("last_month").alias("last_active_month"),
    )


def account_month_spine(staged: DataFrame, include_end_month: bool = False) -> DataFrame:
    """Every month of each account's life between its first and last live month."""
    return account_series(staged, include_end_month).select(
        "account_id",
        "date_month",
        F.col("first_month").alias("first_active_month"),
        F.col("last_month").alias("last_active_month"),
    )


def fill_account_gaps(staged: DataFrame, include_end_month: bool = False) -> DataFrame:
    """The account-month series with months that have no live period at 0 ARR."""
    return account_series(staged, include_end_month).select(
        "account_id",
        "date_month",
        to_double("arr").alias("monthly_arr"),
        F.col("first_month").alias("first_active_month"),
    )


def account_monthly_arr(staged: DataFrame, include_end_month: bool = False) -> DataFrame:
    """Gap-filled monthly ARR per account with the previous month's ARR (0 first)."""
    return account_series(staged, include_end_month).select(
        "account_id",
        "date_month",
        to_double("arr").alias("monthly_arr"),
        F.col("first_month").alias("first_active_month"),
        to_double("prev_arr").alias("previous_month_arr"),
    )


def change_category(arr: Column, prev: Column, is_first_month: Column) -> Column:
    """Movement label; the first rule that holds wins.

    new: positive ARR in the account's first month (free months count for
    that month, so an account that starts free is never new); churn: 0
    after positive; reactivation: positive after 0; upgrade; downgrade;
    otherwise no_change.
    """
    return (
        F.when((arr > 0) & is_first_month, "new")
        .when((arr == 0) & (prev > 0), "churn")
        .when((arr > 0) & (prev == 0), "reactivation")
        .when(arr > prev, "upgrade")
        .when(arr < prev, "downgrade")
        .otherwise("no_change")
    )


def fact_from_series(series: DataFrame) -> DataFrame:
    """Fact columns from an account series holding decimal ``arr``/``prev_arr``."""
    arr, prev = F.col("arr"), F.col("prev_arr")
    return series.select(
        "account_id",
        "date_month",
        to_double(arr).alias("monthly_arr"),
        to_double(prev).alias("previous_month_arr"),
        to_double(arr - prev).alias("arr_change"),
        (arr > 0).alias("is_active"),
        change_category(arr, prev, F.col("date_month") == F.col("first_month")).alias("change_category"),
    )


def monthly_arr_fact(
    staged: DataFrame, include_end_month: bool = False, calendar_source: DataFrame | None = None, buckets: int = 1
) -> DataFrame:
    """The fact table: ARR per account and month, change, activity and label.

    Rows run from each account's first to its last live month, so an account
    that stops for good gets no churn row.  All arithmetic is exact on
    4-decimal values; money is returned as double.  With ``buckets``, no task
    has accounts of two buckets (see ``sweep.key_bucket``).
    """
    return fact_from_series(account_series(staged, include_end_month, calendar_source, buckets))


# ---------------------------------------------------------------------------
# Step-by-step building blocks over intermediate tables.


def sum_monthly_arr(months: DataFrame) -> DataFrame:
    """Exact ARR sum per (account_id, date_month) of subscription-month rows."""
    return months.groupBy("account_id", "date_month").agg(
        to_double(F.sum(exact_money("arr_usd"))).alias("monthly_arr")
    )


def account_bounds_from_totals(totals: DataFrame) -> DataFrame:
    """First and last month per account of account-month totals."""
    return totals.groupBy("account_id").agg(
        F.min("date_month").alias("first_active_month"),
        F.max("date_month").alias("last_active_month"),
    )


def expand_account_bounds(bounds: DataFrame) -> DataFrame:
    """One row per month between each account's bounds, both included."""
    return bounds.where(F.col("first_active_month") <= F.col("last_active_month")).select(
        "account_id",
        F.explode(F.sequence("first_active_month", "last_active_month", one_month())).alias("date_month"),
        "first_active_month",
        "last_active_month",
    )


def fill_gaps_from_totals(totals: DataFrame) -> DataFrame:
    """Gap-fill account-month totals without a join.

    Each row expands to itself plus the empty months up to the account's
    next row; the added months get 0 ARR.
    """
    w = Window.partitionBy("account_id").orderBy("date_month")
    nxt = F.lead("date_month").over(w)
    first = F.min("date_month").over(Window.partitionBy("account_id"))
    spans = totals.select(
        "account_id",
        "date_month",
        "monthly_arr",
        first.alias("first_active_month"),
        F.coalesce(F.add_months(nxt, -1), F.col("date_month")).alias("_until"),
    )
    return spans.select(
        "account_id",
        F.posexplode(F.sequence("date_month", "_until", one_month())).alias("_pos", "_m"),
        "monthly_arr",
        "first_active_month",
    ).select(
        "account_id",
        F.col("_m").alias("date_month"),
        F.when(F.col("_pos") == 0, F.col("monthly_arr")).otherwise(F.lit(0.0)).alias("monthly_arr"),
        "first_active_month",
    )


def add_previous_month_arr(filled: DataFrame) -> DataFrame:
    """The account's ARR one row earlier in the gap-filled series, 0 for the first."""
    w = Window.partitionBy("account_id").orderBy("date_month")
    return filled.withColumn(
        "previous_month_arr", F.coalesce(F.lag("monthly_arr").over(w), F.lit(0.0))
    )


def add_arr_change(series: DataFrame) -> DataFrame:
    return series.withColumn(
        "arr_change",
        to_double(exact_money("monthly_arr") - exact_money("previous_month_arr")),
    )


def add_is_active(series: DataFrame) -> DataFrame:
    return series.withColumn("is_active", F.col("monthly_arr") > 0)


def classify_arr_change(series: DataFrame) -> DataFrame:
    """Add ``change_category`` to a series with monthly, previous and first-month columns."""
    arr, prev = exact_money("monthly_arr"), exact_money("previous_month_arr")
    return series.withColumn(
        "change_category",
        change_category(arr, prev, F.col("date_month") == F.col("first_active_month")),
    )


def fact_from_account_series(series: DataFrame) -> DataFrame:
    """Fact table from an ``account_monthly_arr``-shaped series (step-by-step form)."""
    return classify_arr_change(add_is_active(add_arr_change(series))).select(*FACT_COLUMNS)
