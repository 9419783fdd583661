"""Month calendars: the model's spine, subscription months and report calendars.

The spine's bounds are one-row aggregates.  They enter other plans as scalar
subqueries, which Spark evaluates once and ships as a literal, so no join
with the calendar (and no nested-loop interval join) is ever planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrlens.functions.columns import first_covered_month, last_covered_month, month_start
from arrlens.operators.sweep import one_month


def spine_bounds(staged: DataFrame) -> DataFrame:
    """One row: month of the earliest start and month of the latest end (null when empty)."""
    return staged.agg(
        month_start(F.min("start_date")).alias("spine_start"),
        month_start(F.max("end_date")).alias("spine_end"),
    )


def spine_end(staged: DataFrame) -> Column:
    """The spine's end month as a scalar-subquery column."""
    return staged.select(month_start(F.max("end_date"))).scalar()


def last_spine_month(staged: DataFrame, include_end_month: bool = False) -> Column:
    """The last month of the model's calendar.

    By default the calendar stops one month before the month of the latest
    end date (that month is excluded); ``include_end_month`` keeps it.
    """
    end = spine_end(staged)
    return end if include_end_month else F.add_months(end, -1)


def month_spine(staged: DataFrame, include_end_month: bool = False) -> DataFrame:
    """One row per month from the spine's start up to (by default excluding) its end."""
    bounds = spine_bounds(staged)
    last = F.col("spine_end") if include_end_month else F.add_months("spine_end", -1)
    return bounds.where(F.col("spine_start") <= last).select(
        F.explode(F.sequence(F.col("spine_start"), last, one_month())).alias("date_month")
    )


def covered_months(
    staged: DataFrame, include_end_month: bool = False, calendar_source: DataFrame | None = None
) -> tuple[Column, Column]:
    """First and last month a staged period counts in, capped at the calendar's end.

    A period counts in month M when start_date <= last day of M <= end_date.
    The calendar comes from ``calendar_source`` (default: ``staged`` itself),
    so a subset of accounts can be recomputed against the whole data set's
    calendar.
    """
    source = staged if calendar_source is None else calendar_source
    lo = first_covered_month("start_date")
    hi = F.least(last_covered_month("end_date"), last_spine_month(source, include_end_month))
    return lo, hi


def subscription_months(
    staged: DataFrame, include_end_month: bool = False, calendar_source: DataFrame | None = None
) -> DataFrame:
    """One row per staged period and calendar month it is live at month end.

    A narrow expansion with no shuffle; periods spanning no month end yield
    nothing, and repeated staged rows give repeated output rows.
    """
    lo, hi = covered_months(staged, include_end_month, calendar_source)
    return (
        staged.select("account_id", "subscription_id", "product_line", "arr_usd", lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select(
            "account_id",
            "subscription_id",
            "product_line",
            "arr_usd",
            F.explode(F.sequence("_lo", "_hi", one_month())).alias("date_month"),
        )
    )


def calendar_months(df: DataFrame) -> DataFrame:
    """Every month from the least to the greatest ``date_month`` of ``df``, both included."""
    bounds = df.agg(F.min("date_month").alias("lo"), F.max("date_month").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(month_start("lo"), month_start("hi"), one_month())).alias("date_month")
    )


def missing_months(df: DataFrame) -> DataFrame:
    """Months of ``calendar_months(df)`` in which ``df`` has no row."""
    present = df.select(month_start("date_month").alias("date_month")).distinct()
    return calendar_months(df).join(present, "date_month", "left_anti")
