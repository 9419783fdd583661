"""Renewal chains: connected components of subscription periods.

Period Q renews period P when they share account and product line and Q
starts the day after P ends.  A day on which one period takes over from
another is a handover; chains are joined at handovers and nowhere else.

The graph has handover days as nodes, not periods: a period that begins and
ends in a handover links two of them.  An account and product line has at
most one node per calendar day however many periods it has, so a small
union-find settles it in memory that the calendar bounds.  It runs twice:
over the links as they lie, spread over all tasks, which leaves one row per
day and task; then over those rows, brought together by account and product.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.sources.catalog import stored

GROUP = ["account_id", "product_line"]
PERIOD = GROUP + ["start_date", "end_date"]


def distinct_periods(staged: DataFrame) -> DataFrame:
    """Distinct (account, product line, start, end) of staged rows with both keys."""
    return (
        staged.where(F.col("account_id").isNotNull() & F.col("product_line").isNotNull())
        .select(*PERIOD)
        .distinct()
    )


def with_handovers(periods: DataFrame) -> DataFrame:
    """Periods with the handover they begin in (``taken``) and end in (``given``), null if none."""
    next_day = F.when(F.col("end_date") < F.lit("9999-12-31").cast("date"), F.date_add("end_date", 1))
    periods = periods.withColumn("next_day", next_day)
    side = F.explode(
        F.array(
            F.struct(F.col("start_date").alias("day"), F.lit(True).alias("starts")),
            F.struct(F.col("next_day").alias("day"), F.lit(False).alias("starts")),
        )
    )
    days = (
        periods.select(*GROUP, side.alias("side"))
        .groupBy(*GROUP, F.col("side.day").alias("day"))
        .agg(F.bool_or("side.starts").alias("starts"), F.bool_and("side.starts").alias("only_starts"))
        .where("day IS NOT NULL AND starts AND NOT only_starts")
    )
    taken = days.select(*GROUP, F.col("day").alias("start_date"), F.col("day").alias("taken"))
    given = days.select(*GROUP, F.col("day").alias("next_day"), F.col("day").alias("given"))
    return periods.join(taken, [*GROUP, "start_date"], "left").join(given, [*GROUP, "next_day"], "left").drop("next_day")


def _joined_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every linked day with the earliest day it is joined to; rows come sorted by group."""
    group, parent = None, {}

    def root(day):
        while parent[day] != day:
            parent[day] = parent[parent[day]]
            day = parent[day]
        return day

    def settled():
        return [(*group, day, root(day)) for day in parent]

    for batch in batches:
        done = []
        for account, product, day, other in batch.itertuples(index=False, name=None):
            if (account, product) != group:
                done += settled() if group else []
                group, parent = (account, product), {}
            a, b = root(parent.setdefault(day, day)), root(parent.setdefault(other, other))
            parent[max(a, b)] = min(a, b)
        yield pd.DataFrame(done, columns=[*GROUP, "day", "first_day"])
    if group:
        yield pd.DataFrame(settled(), columns=[*GROUP, "day", "first_day"])


def joined_handovers(links: DataFrame) -> DataFrame:
    """(group, day, first_day) for each handover that ``links`` joins to others."""
    schema = "account_id int, product_line string, day date, first_day date"
    partly = links.sortWithinPartitions(*GROUP).mapInPandas(_joined_days, schema)
    return partly.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(_joined_days, schema)


def renewal_chains(staged: DataFrame) -> DataFrame:
    """One row per distinct period with its chain's first start, last end and size."""
    periods = stored(with_handovers(distinct_periods(staged)), "renewal-periods")
    periods = periods.withColumn("day", F.coalesce("taken", "given"))
    joined = joined_handovers(periods.where("taken < given").select(*GROUP, "taken", "given"))

    totals = [F.min("chain_start").alias("chain_start"), F.max("chain_end").alias("chain_end"), F.sum("chain_periods").alias("chain_periods")]
    days = (
        periods.where("day IS NOT NULL")
        .groupBy(*GROUP, "day")
        .agg(F.min("start_date").alias("chain_start"), F.max("end_date").alias("chain_end"), F.count("*").alias("chain_periods"))
        .join(joined, [*GROUP, "day"], "left")
        .withColumn("first_day", F.coalesce("first_day", "day"))
    )
    chains = days.groupBy(*GROUP, "first_day").agg(*totals)
    # Joined by day, so that the periods of one long chain meet in many tasks.
    chain_of_day = days.select(*GROUP, "day", "first_day").join(chains, [*GROUP, "first_day"]).drop("first_day")
    return periods.join(chain_of_day, [*GROUP, "day"], "left").select(
        *PERIOD,
        F.coalesce("chain_start", "start_date").alias("chain_start"),
        F.coalesce("chain_end", "end_date").alias("chain_end"),
        F.coalesce("chain_periods", F.lit(1)).cast("long").alias("chain_periods"),
    )
