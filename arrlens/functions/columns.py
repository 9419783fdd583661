"""Column-level building blocks: money arithmetic, month arithmetic, display.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is summed and compared as a 4-decimal fixed-point value so that the
# order of additions across partitions can never change a result or a label
# (0.1 + 0.2 must equal 0.3).
MONEY = DecimalType(18, 4)

# ARR strictly between 0 and this value is the billing system's marker for a
# free subscription and is replaced by 0 during staging.
FREE_ARR_THRESHOLD = 0.001


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money(c: Column | str) -> Column:
    """ARR as a fixed-point decimal; raises on values that do not fit."""
    return _col(c).cast(MONEY)


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def normalized_arr(c: Column | str, threshold: float = FREE_ARR_THRESHOLD) -> Column:
    """ARR with the free-subscription marker replaced by 0.

    Values strictly between 0 and ``threshold`` become 0.0; the threshold
    itself, 0, negative values and null are returned unchanged.
    """
    c = _col(c)
    return F.when((c > 0) & (c < F.lit(threshold)), F.lit(0.0)).otherwise(c)


def month_start(c: Column | str) -> Column:
    """First day of the month holding the date (stays a date, not a timestamp)."""
    return F.trunc(_col(c), "month")


def first_covered_month(start: Column | str) -> Column:
    """First month whose last day is on or after ``start``: the start's month."""
    return month_start(start)


def last_covered_month(end: Column | str) -> Column:
    """Last month whose last day is on or before ``end``.

    A period is live in a month when it covers the month's last day, so a
    period ending mid-month does not count in its final month.  Written
    without ``date_add`` so that an end on 9999-12-31 cannot overflow.
    """
    end = _col(end)
    return F.when(end == F.last_day(end), month_start(end)).otherwise(
        F.add_months(month_start(end), -1)
    )


def format_usd(c: Column | str) -> Column:
    """US-dollar text: ``$`` then thousands separators and two decimals.

    A negative amount prints as ``$-5.00``.
    """
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))
