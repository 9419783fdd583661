"""Column expressions shared by the operators."""

from arrlens.functions.columns import (
    FREE_ARR_THRESHOLD,
    MONEY,
    exact_money,
    first_covered_month,
    format_usd,
    last_covered_month,
    month_start,
    normalized_arr,
    to_double,
)

__all__ = [
    "FREE_ARR_THRESHOLD",
    "MONEY",
    "exact_money",
    "first_covered_month",
    "format_usd",
    "last_covered_month",
    "month_start",
    "normalized_arr",
    "to_double",
]
