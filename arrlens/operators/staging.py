"""Typing, cleaning and filtering of raw subscription periods.

All of these are narrow projections and filters: no shuffle, and the filters
on plain columns reach the parquet scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.functions.columns import FREE_ARR_THRESHOLD, normalized_arr
from arrlens.sources.schemas import TYPED_COLUMNS

# Raw column -> (typed name, type).  Casts are ANSI casts, so a value that
# does not fit (an account id beyond 32 bits, say) fails the job instead of
# silently becoming null.
_TYPED = [
    ("account_id", "account_id", "int"),
    ("subscription_id", "subscription_id", "string"),
    ("subscription_quantity", "subscription_quantity", "int"),
    ("subscription_deal_close_date", "deal_close_date", "date"),
    ("subscription_start_date", "start_date", "date"),
    ("subscription_end_date", "end_date", "date"),
    ("subscription_product_line", "product_line", "string"),
    ("subscription_status", "status", "string"),
    ("subscription_arr_usd", "arr_usd", "double"),
]


def typed_columns() -> list:
    """The nine typed, renamed columns as expressions over raw column names."""
    return [F.col(src).cast(t).alias(dst) for src, dst, t in _TYPED]


def cast_subscriptions(raw: DataFrame) -> DataFrame:
    """Rename and type every raw record; nothing is filtered or normalised."""
    return raw.select(*typed_columns())


def normalize_free_arr(typed: DataFrame, threshold: float = FREE_ARR_THRESHOLD) -> DataFrame:
    """Replace the free-subscription marker ARR (0 < arr < threshold) by 0."""
    return typed.withColumn("arr_usd", normalized_arr("arr_usd", threshold))


def filter_valid_dates(typed: DataFrame) -> DataFrame:
    """Keep records with start_date <= end_date; a null date drops the row."""
    return typed.where(F.col("start_date") <= F.col("end_date"))


def filter_non_negative_arr(typed: DataFrame) -> DataFrame:
    """Keep records with arr_usd >= 0; a null ARR drops the row."""
    return typed.where(F.col("arr_usd") >= 0)


def staging_condition():
    """The staging filter, on raw column names (so it is pushed to the scan)."""
    return (F.col("subscription_start_date") <= F.col("subscription_end_date")) & (
        F.col("subscription_arr_usd") >= 0
    )


def stage_subscriptions(raw: DataFrame, threshold: float = FREE_ARR_THRESHOLD) -> DataFrame:
    """Clean and type raw periods: drop inverted dates and negative or null ARR,
    rename the columns and zero the free-subscription marker.

    Repeated rows and repeated ids are kept; text is not trimmed or re-cased.
    Filtering on the raw columns before the casts lets the predicate reach
    the parquet reader.
    """
    return normalize_free_arr(cast_subscriptions(raw.where(staging_condition())), threshold).select(
        *TYPED_COLUMNS
    )
