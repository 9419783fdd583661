"""Month-level interval sweep.

Many questions in the revenue model are "what is the total of some measure
over the periods live in month M, for each key and month".  Expanding every
period into all of its months costs one row per period-month and, when one
key (an account) holds a large share of the periods, sends most of that work
to a single task.

The sweep instead turns each period into two events: +measure at its first
month and -measure at the month after its last.  Events are summed per
(key, month) -- Spark combines them map-side before the shuffle, so a hot key
is spread over its months -- and a running sum over each key's change points
gives the value of every month.  A key has at most one change point per
calendar month, so the window stage holds a bounded number of rows per key
however many periods it has.  Segments between change points are finally
expanded into months with ``sequence``.

Change points are dealt over a fixed number of tasks.  Spark would merge small
partitions by their size before the expansion, and so make tasks of very many months.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def one_month():
    """A one-month step for ``sequence`` over dates."""
    return F.expr("INTERVAL 1 MONTH")


def key_bucket(*keys: str, buckets: int) -> Column:
    """The bucket of a row's keys; ``dealt`` with as many buckets never mixes two of them in one partition."""
    return F.pmod(F.hash(*keys), F.lit(buckets)).cast("int")


def dealt(df: DataFrame, *keys: str, buckets: int = 1) -> DataFrame:
    """Rows with equal ``keys`` in one partition, in ``spark.sql.shuffle.partitions`` partitions that aren't merged.

    Their number is rounded up to a multiple of ``buckets``.  Spark deals rows by the
    same hash as ``key_bucket``, so each partition then belongs to one bucket.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(-(-partitions // buckets) * buckets, *keys)


def month_change_points(
    periods: DataFrame,
    keys: list[str],
    first_month: Column,
    last_month: Column,
    measures: Mapping[str, Column],
    buckets: int = 1,
) -> DataFrame:
    """Per key, the months where the live totals change, with running totals.

    ``first_month``/``last_month`` are first-of-month dates bounding the
    months a period counts in (both included); periods with
    ``first_month > last_month`` or a null bound contribute nothing.
    ``measures`` are summed over live periods; a ``live_periods`` count is
    always added.  ``buckets`` is that of ``dealt``.

    Output columns: keys, ``date_month`` (a change point), ``next_month``
    (the following change point, null on the key's closing marker), each
    measure's running total, its value at the previous change point
    (``prev_<name>``, 0 for the first), ``live_periods``, ``first_month``
    and ``last_month`` of the key.
    """
    names = list(measures)
    bounded = periods.select(
        *keys,
        first_month.alias("_lo"),
        last_month.alias("_hi"),
        *[measures[n].alias(n) for n in names],
    ).where(F.col("_lo") <= F.col("_hi"))

    opening = F.struct(
        F.col("_lo").alias("date_month"),
        *[F.col(n).alias(n) for n in names],
        F.lit(1).cast("long").alias("live_periods"),
    )
    closing = F.struct(
        F.add_months("_hi", 1).alias("date_month"),
        *[(-F.col(n)).alias(n) for n in names],
        F.lit(-1).cast("long").alias("live_periods"),
    )
    events = bounded.select(*keys, F.explode(F.array(opening, closing)).alias("_e")).select(
        *keys, "_e.*"
    )
    totals = names + ["live_periods"]
    deltas = dealt(events.groupBy(*keys, "date_month").agg(*[F.sum(n).alias(n) for n in totals]), *keys, buckets=buckets)

    ordered = Window.partitionBy(*keys).orderBy("date_month")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    with_running = deltas.select(
        *keys,
        "date_month",
        *[F.sum(n).over(running).alias(n) for n in totals],
        F.lead("date_month").over(ordered).alias("next_month"),
        F.min("date_month").over(whole).alias("first_month"),
        F.add_months(F.max("date_month").over(whole), -1).alias("last_month"),
    )
    return with_running.select(
        *keys,
        "date_month",
        "next_month",
        *totals,
        *[
            F.coalesce(F.lag(n).over(ordered), F.lit(0).cast(with_running.schema[n].dataType)).alias(
                f"prev_{n}"
            )
            for n in names
        ],
        "first_month",
        "last_month",
    )


def month_series(change_points: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Expand change points into one row per key and month, first to last.

    Months between change points repeat the running totals; gap months (no
    live period) appear with zero totals and ``live_periods`` 0.  Each row
    also carries ``prev_<measure>``, the value of the month before (0 for the
    key's first month).
    """
    segments = change_points.where(F.col("next_month").isNotNull())
    exploded = segments.select(
        *keys,
        F.posexplode(
            F.sequence(F.col("date_month"), F.add_months("next_month", -1), one_month())
        ).alias("_pos", "_month"),
        *measures,
        *[f"prev_{m}" for m in measures],
        "live_periods",
        "first_month",
        "last_month",
    )
    return exploded.select(
        *keys,
        F.col("_month").alias("date_month"),
        *measures,
        *[
            F.when(F.col("_pos") == 0, F.col(f"prev_{m}")).otherwise(F.col(m)).alias(f"prev_{m}")
            for m in measures
        ],
        "live_periods",
        "first_month",
        "last_month",
    )


def monthly_interval_totals(
    periods: DataFrame,
    keys: list[str],
    first_month: Column,
    last_month: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sweep then expand: every key's months from its first to its last live month."""
    points = month_change_points(periods, keys, first_month, last_month, measures)
    return month_series(points, keys, list(measures))
