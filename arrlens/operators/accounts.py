"""How accounts behave over time: how long they pay, how they leave and return, and what they are worth.

Every report takes the fact table's rows with a known account and the last
month that was observed in full; later months hold contracts, not behaviour.
An account has at most one row per month, so windows over one account stay small.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrlens.functions.columns import exact_money, to_double
from arrlens.operators.sweep import one_month
from arrlens.sources.catalog import stored

#: ARR states of an account and the ARR from which each begins; 0 is ``none``.
ARR_STATES = (("small", 0), ("medium", 1_000), ("large", 10_000), ("top", 100_000))
MONTHLY_DISCOUNT = 0.01
#: Precision of the stored account sketches: 2**14 registers, a standard error of 0.8 percent.
SKETCH_BITS = 14


def _months_from(first: Column | str, last: Column | str) -> Column:
    return F.round(F.months_between(last, first)).cast("int")


def _paying(fact: DataFrame, last_month: date) -> DataFrame:
    return fact.where(F.col("is_active") & (F.col("date_month") <= F.lit(last_month)))


def account_survival_curve(fact: DataFrame, last_month: date) -> DataFrame:
    """The estimated share of accounts that still pay k months after their first paying month.

    An account is at risk in month k if it paid in all months before and
    month k is observed; accounts that still pay at the end leave the curve
    without being lost.  Only counts by length leave the accounts, so the curve
    itself is worked out on a few hundred rows.
    """
    by_month = Window.partitionBy("account_id").orderBy("date_month")
    first = F.first("date_month").over(by_month)
    runs = (
        _paying(fact, last_month)
        .select("account_id", first.alias("first"), _months_from(first, "date_month").alias("k"), F.row_number().over(by_month).alias("n"))
        .groupBy("account_id", "first")
        .agg(F.count_if(F.col("k") == F.col("n") - 1).cast("int").alias("paid"))
    )
    observed = _months_from("first", F.lit(last_month))
    lengths = (
        runs.select(F.least("paid", observed).alias("months"), (F.col("paid") <= observed).alias("left"))
        .groupBy("months", "left")
        .agg(F.count(F.lit(1)).alias("accounts"))
        .where("months > 0")
    )
    counted = (
        lengths.select(F.explode(F.sequence(F.lit(1), "months")).alias("months_since_start"), "*")
        .groupBy("months_since_start")
        .agg(F.sum("accounts").alias("at_risk"), F.sum(F.expr("if(left and months = months_since_start, accounts, 0)")).alias("lost"))
    )
    until = Window.orderBy("months_since_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(until)
    spread = F.sum(F.try_divide(F.col("lost").cast("double"), F.col("at_risk").cast("double") * (F.col("at_risk") - F.col("lost")))).over(until)
    return counted.select("months_since_start", "at_risk", "lost", survival.alias("survival"), spread.alias("spread")).select(
        "months_since_start",
        "at_risk",
        "lost",
        "survival",
        F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("spread")).alias("standard_error"),
    )


def account_movement_patterns(fact: DataFrame, last_month: date) -> DataFrame:
    """Each time a paying account left: its last movement before, the ARR that went, and its return, if any.

    A month without a row counts like one with ARR 0, so accounts that stop
    for good are there too.
    """
    by_month = Window.partitionBy("account_id").orderBy("date_month")
    moved = F.when(F.col("change_category") != "no_change", F.struct("change_category", "date_month"))
    left_month = F.add_months("date_month", 1)
    months = _paying(fact, last_month).select(
        "account_id",
        left_month.alias("left_month"),
        F.col("monthly_arr").alias("lost_arr"),
        # The first month of every paying stretch is a movement, so unpaid months need not be looked at.
        F.last(moved, ignorenulls=True).over(by_month).alias("last"),
        F.lead(F.struct("date_month", "monthly_arr")).over(by_month).alias("next"),
    )
    left = (F.col("left_month") <= F.lit(last_month)) & (F.col("next").isNull() | (F.col("next.date_month") > F.col("left_month")))
    return months.where(left).select(
        "account_id",
        "left_month",
        "lost_arr",
        F.col("last.change_category").alias("last_movement"),
        F.col("last.date_month").alias("movement_month"),
        F.col("next.date_month").alias("returned_month"),
        F.col("next.monthly_arr").alias("returned_arr"),
    )


def arr_concentration(fact: DataFrame, last_month: date) -> DataFrame:
    """Every paying account of the month by size, with the running share of revenue and of accounts.

    Accounts are sorted into ranges of ARR.  Each range is ranked by itself and
    starts from the totals of the ranges above it, so no task sees all accounts.
    """
    size = F.struct((-exact_money("monthly_arr")).alias("below"), "account_id")
    month = fact.where(F.col("is_active") & (F.col("date_month") == F.lit(last_month)))
    ranged = month.select("account_id", exact_money("monthly_arr").alias("arr"), size.alias("size")).repartitionByRange("size")
    ranged = stored(ranged.withColumn("range", F.spark_partition_id()), "arr-ranges")

    above = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    # One row per range from here, as many as the shuffle has partitions.
    starts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("accounts"), F.sum("arr").alias("sum"))
    nothing = F.lit(0).cast("decimal(28,4)")
    starts = starts.select(
        "range",
        F.coalesce(F.sum("accounts").over(above), F.lit(0)).alias("rank_before"),
        F.coalesce(F.sum("sum").over(above), nothing).alias("arr_before"),
        F.sum("accounts").over(whole).alias("all_accounts"),
        F.sum("sum").over(whole).alias("all_arr"),
    )
    within = Window.partitionBy("range").orderBy("size")
    ranked = ranged.withColumns({"n": F.row_number().over(within), "running": F.sum("arr").over(within)}).join(F.broadcast(starts), "range")
    ranked = ranked.withColumns({"arr_rank": F.col("rank_before") + F.col("n"), "cumulative": F.col("arr_before") + F.col("running")})
    return ranked.select(
        "account_id",
        "arr_rank",
        to_double("arr").alias("monthly_arr"),
        to_double("cumulative").alias("cumulative_arr"),
        (to_double("cumulative") / to_double("all_arr")).alias("cumulative_arr_share"),
        (F.col("arr_rank") / F.col("all_accounts")).alias("cumulative_account_share"),
    )


def monthly_account_sketches(fact: DataFrame, last_month: date) -> DataFrame:
    """A small summary of each month's paying accounts, which can be merged with other months'."""
    return _paying(fact, last_month).groupBy("date_month").agg(F.hll_sketch_agg("account_id", F.lit(SKETCH_BITS)).alias("accounts"))


def distinct_accounts_any_period(sketches: DataFrame) -> DataFrame:
    """How many different accounts paid in each span of months, from the monthly summaries alone.

    For each first month the summaries are merged month by month, so a span costs
    one merge, not one for each of its months.
    """
    ends = sketches.agg(F.min("date_month").alias("lo"), F.max("date_month").alias("hi")).where("lo is not null")
    months = ends.select("lo", F.explode(F.sequence("lo", "hi", one_month())).alias("date_month"))
    filled = months.join(sketches, "date_month", "left")
    spans = filled.select(F.explode(F.sequence("lo", "date_month", one_month())).alias("from_month"), F.col("date_month").alias("to_month"), "accounts")
    merged = F.hll_union_agg("accounts").over(Window.partitionBy("from_month").orderBy("to_month"))
    return spans.select("from_month", "to_month", F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double").alias("accounts_estimate"))


def _arr_state(arr: Column) -> Column:
    state = F.when(arr == 0, "none")
    for (name, _), (_, until) in zip(ARR_STATES, ARR_STATES[1:], strict=False):
        state = state.when(arr < until, name)
    return state.otherwise(ARR_STATES[-1][0])


def state_values(months: dict[str, int], arr: dict[str, float], moves: dict[tuple[str, str], int]) -> dict[str, float]:
    """The expected revenue from now on of an account in each state, discounted by month.

    ``months`` and ``arr`` are the account-months seen in each state and their
    total ARR; ``moves`` counts what followed.  A state nothing followed stays.
    """
    names = sorted(months)
    follows = np.array([[moves.get((s, t), 0) for t in names] for s in names], dtype=float)
    follows[np.diag_indices(len(names))] += follows.sum(axis=1) == 0
    follows /= follows.sum(axis=1, keepdims=True)
    revenue = np.array([arr[s] / months[s] / 12 for s in names])
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - follows / (1 + MONTHLY_DISCOUNT), revenue).tolist(), strict=True))


def expected_account_value(fact: DataFrame, last_month: date) -> DataFrame:
    """Expected future revenue of each paying account, by how accounts in its ARR state went on.

    The months after an account's last row all have ARR 0; they are counted,
    not built.  Only the counts of moves between the five states reach the driver.
    """
    by_month = Window.partitionBy("account_id").orderBy("date_month")
    arr = exact_money("monthly_arr")
    started = F.max(F.col("is_active")).over(by_month)
    seen = (
        fact.where(F.col("date_month") <= F.lit(last_month))
        .select("account_id", "date_month", arr.alias("arr"), _arr_state(arr).alias("state"), started.alias("started"))
        .where("started")
        .withColumn("next", F.lead("state").over(by_month))
    )
    missing = F.when(F.col("next").isNull(), _months_from("date_month", F.lit(last_month))).otherwise(0)
    seen = stored(seen.withColumn("missing", missing).drop("started"), "account-states")
    follows = F.coalesce("next", F.when(F.col("missing") > 0, "none"))
    counted = seen.groupBy("state", follows.alias("follows")).agg(
        F.count(F.lit(1)).alias("months"), F.sum("arr").alias("arr"), F.sum("missing").alias("missing"), F.count_if(F.col("missing") > 0).alias("ended")
    )
    months, total, moves = {}, {}, {}
    for r in counted.collect():
        months[r.state] = months.get(r.state, 0) + r.months
        total[r.state] = total.get(r.state, 0.0) + float(r.arr)
        if r.follows:
            moves[r.state, r.follows] = moves.get((r.state, r.follows), 0) + r.months
        if r.missing:
            months["none"], total["none"] = months.get("none", 0) + r.missing, total.get("none", 0.0)
            moves["none", "none"] = moves.get(("none", "none"), 0) + r.missing - r.ended
    values = state_values(months, total, moves) if months else {}
    value = F.create_map(*(F.lit(x) for pair in values.items() for x in pair)) if values else F.create_map().cast("map<string,double>")
    return seen.where((F.col("date_month") == F.lit(last_month)) & (F.col("arr") > 0)).select(
        "account_id", to_double("arr").alias("monthly_arr"), F.col("state").alias("arr_state"), value[F.col("state")].alias("expected_value")
    )
