"""Every version a subscription has had, and what late changes did to closed months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrlens.functions.columns import exact_money, last_covered_month, month_start, normalized_arr, to_double
from arrlens.operators.staging import staging_condition
from arrlens.operators.sweep import month_change_points, monthly_interval_totals
from arrlens.sources.schemas import RAW_COLUMNS

HISTORY_COLUMNS = [
    "subscription_id",
    "update_id",
    "valid_from",
    "valid_to",
    "is_current",
    *(c for c in RAW_COLUMNS if c != "subscription_id"),
]


def subscription_versions(records: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored records and every insert or update, each with the time in which it was current.

    A version ends when the next change of its id arrives, a delete included.
    Stored records have no start, and end at their id's first change; repeated
    ones stay repeated.  An update delivered twice is one change.
    """
    changes = updates.dropDuplicates(["update_id"])
    next_change = F.lead("received_at").over(Window.partitionBy("subscription_id").orderBy("received_at", "update_id"))
    later = changes.withColumn("valid_to", next_change).where(F.col("change_type") != "delete")
    first_change = updates.groupBy("subscription_id").agg(F.min("received_at").alias("valid_to"))
    opening = records.join(first_change, "subscription_id", "left").select(
        F.lit(None).cast("long").alias("update_id"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", *RAW_COLUMNS
    )
    versions = opening.unionByName(later.select("update_id", F.col("received_at").alias("valid_from"), "valid_to", *RAW_COLUMNS))
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def subscription_history(records: DataFrame, updates: DataFrame) -> DataFrame:
    """``subscription_versions`` with each distinct stored record once.

    The distinct rows that are current are those of the merged records.
    """
    return subscription_versions(records.select(*RAW_COLUMNS).distinct(), updates)


def _utc_month(time: str) -> Column:
    return month_start(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")))


def arr_restatements(records: DataFrame, updates: DataFrame) -> DataFrame:
    """How the changes received in each month altered the ARR of earlier months.

    Each version adds its ARR in the month it arrives and takes it away in the
    month that ends it.  Two sweeps turn that into differences, first by account,
    which tells increases from decreases, then over all accounts.  No account is
    ever expanded into its months.
    """
    versions = subscription_versions(records, updates).where(staging_condition() & F.col("account_id").isNotNull())
    arr = exact_money(normalized_arr("subscription_arr_usd"))
    begins = F.struct(_utc_month("valid_from").alias("close_month"), arr.alias("arr"))
    ends = F.struct(_utc_month("valid_to").alias("close_month"), (-arr).cast("decimal(18,4)").alias("arr"))
    lo, hi = month_start("subscription_start_date"), last_covered_month("subscription_end_date")
    altered = versions.select(
        "account_id", lo.alias("lo"), hi.alias("hi"), F.explode(F.array(begins, ends)).alias("e")
    ).select("account_id", "lo", "hi", "e.*")

    by_account = month_change_points(
        altered.where(F.col("close_month").isNotNull()), ["close_month", "account_id"], F.col("lo"), F.col("hi"), {"arr": F.col("arr")}
    ).where((F.col("arr") != 0) & F.col("next_month").isNotNull())
    nothing = F.lit(0).cast("decimal(28,4)")
    changes = monthly_interval_totals(
        by_account,
        ["close_month"],
        F.col("date_month"),
        F.add_months("next_month", -1),
        {"raised": F.greatest("arr", nothing), "lowered": F.least("arr", nothing), "accounts": F.lit(1).cast("long")},
    ).select("close_month", "date_month", "raised", "lowered", "accounts")

    opening = monthly_interval_totals(
        versions.where(F.col("valid_from").isNull()).withColumn("state", F.lit("opening")),
        ["state"],
        lo,
        hi,
        {"opening": arr},
    ).select("date_month", "opening")
    # One row per close and month from here on.
    until_now = Window.partitionBy("date_month").orderBy("close_month")
    restated = F.coalesce("opening", nothing) + F.sum(F.col("raised") + F.col("lowered")).over(until_now)
    return (
        changes.join(opening, "date_month", "left")
        .withColumn("restated", restated)
        .where((F.col("accounts") > 0) & (F.col("date_month") < F.col("close_month")))
        .select(
            "close_month",
            "date_month",
            to_double(F.col("restated") - F.col("raised") - F.col("lowered")).alias("previous_arr"),
            to_double("raised").alias("raised_arr"),
            to_double("lowered").alias("lowered_arr"),
            to_double("restated").alias("restated_arr"),
            F.col("accounts").alias("accounts_changed"),
        )
    )


def subscription_state_as_of(records: DataFrame, updates: DataFrame) -> DataFrame:
    """What the books held of a subscription when each change to it happened, and how far its ARR was off.

    A change happens (``changed_at``) before it arrives (``received_at``).  Each
    one is both a version, from its arrival on, and a question, at the time it
    happened.  Both kinds are sorted by subscription and month; the version
    current at a month's end is carried over to the months after it, so that
    no task has to hold or sort all changes of a subscription.
    """
    changes = updates.dropDuplicates(["update_id"])
    kept = (F.col("change_type") != "delete") & staging_condition()
    nothing = F.lit(0).cast("decimal(18,4)")
    changes = changes.select(
        "subscription_id", "update_id", "changed_at", "received_at", "change_type",
        F.when(kept, exact_money(normalized_arr("subscription_arr_usd"))).otherwise(nothing).alias("arr"),
    )
    version = F.struct("update_id", (F.col("change_type") != "delete").alias("held"), "arr")
    arrives = F.struct(F.col("received_at").alias("at"), F.lit(False).alias("asks"), version.alias("version"))
    happens = F.struct(F.col("changed_at").alias("at"), F.lit(True).alias("asks"), F.lit(None).cast(_type(changes, version)).alias("version"))
    events = changes.withColumn("event", F.explode(F.array(arrives, happens))).select("*", "event.*").where("at is not null")
    events = events.withColumn("month", F.date_trunc("month", "at"))

    order = ["at", "asks", "update_id"]
    latest = F.last("version", ignorenulls=True).over(Window.partitionBy("subscription_id", "month").orderBy(*order))
    closing = events.where("not asks").groupBy("subscription_id", "month").agg(F.max_by("version", F.struct("at", "update_id")).alias("closing"))
    # One row per subscription and month with an arrival; each holds until the next such month.
    next_month = F.lead("month").over(Window.partitionBy("subscription_id").orderBy("month"))
    carried = closing.withColumn("until", next_month).withColumnRenamed("month", "since")
    months = events.where("asks").select("subscription_id", "month").distinct()
    carried = (
        months.join(carried, "subscription_id")
        .where((F.col("month") > F.col("since")) & (F.col("until").isNull() | (F.col("month") <= F.col("until"))))
        .select("subscription_id", "month", "closing")
    )

    opening_arr = F.when(staging_condition(), exact_money(normalized_arr("subscription_arr_usd"))).otherwise(nothing)
    opening = (
        records.select(*RAW_COLUMNS)
        .distinct()
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(opening_arr).alias("opening_arr"))
    )
    asked = (
        events.withColumn("latest", latest)
        .where("asks")
        .join(carried, ["subscription_id", "month"], "left")
        .withColumn("version", F.coalesce("latest", "closing"))
        .join(opening, "subscription_id", "left")
    )
    before = F.col("version").isNull()
    held_arr = F.when(before, F.coalesce("opening_arr", nothing)).when(F.col("version.held"), F.col("version.arr")).otherwise(nothing)
    return asked.select(
        "update_id",
        "subscription_id",
        "changed_at",
        "received_at",
        F.when(before, F.coalesce("rows", F.lit(0))).otherwise(F.col("version.held").cast("long")).alias("held_versions"),
        F.when(F.col("version.held"), F.col("version.update_id")).alias("held_update_id"),
        to_double(held_arr).alias("held_arr"),
        to_double("arr").alias("new_arr"),
        to_double(F.col("arr") - held_arr).alias("arr_gap"),
    )


def _type(df: DataFrame, column: Column) -> str:
    return df.select(column.alias("c")).schema["c"].dataType.simpleString()
