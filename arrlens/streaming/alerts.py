"""Alerts for paid subscriptions that ended and were not followed by anything.

A run first stores the changes that the feed has gained since the last run,
then raises the alerts that fell due up to the latest of them.  The feed's own
clock decides, so an account that sends nothing further is found too.  Alerts
wait for the end of the run because files may be read in any order: a renewal
in one of them must count before an alert goes out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrlens.functions.columns import exact_money, normalized_arr, to_double
from arrlens.operators.history import subscription_history
from arrlens.operators.staging import staging_condition
from arrlens.sources.files import child_names
from arrlens.streaming.updates import DAY, StreamPaths, append_new, read_batches, stream_dedup_updates

ALERT_KEYS = ["account_id", "product_line", "end_date"]


def _utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def overdue_renewals(records: DataFrame, updates: DataFrame, wait_days: int = 30) -> DataFrame:
    """Paid subscriptions that had ended ``wait_days`` full days before, with nothing later known by then.

    An alert falls due at midnight UTC after the waiting time, between the
    first and the last arrival in ``updates``.  What is known then are the
    versions current at that moment.  Each version that ends later rules out a
    range of end dates for its account and product line; these ranges are
    added up by day, so an account with very many subscriptions costs no task
    more than the days of the feed.
    """
    due = wait_days + 1
    window = updates.agg(
        F.date_sub(_utc_day(F.min("received_at")), due - 1).alias("first"), F.date_sub(_utc_day(F.max("received_at")), due).alias("last")
    )
    known_from = F.coalesce(F.date_sub(_utc_day("valid_from"), due - 1), F.col("first"))
    known_to = F.coalesce(F.date_sub(_utc_day("valid_to"), due), F.col("last"))
    versions = (
        subscription_history(records, updates)
        .where(staging_condition() & F.col("account_id").isNotNull() & F.col("subscription_product_line").isNotNull())
        .crossJoin(F.broadcast(window))  # one row
        .select(
            F.col("account_id").cast("int").alias("account_id"),
            F.col("subscription_product_line").alias("product_line"),
            F.col("subscription_end_date").alias("end_date"),
            exact_money(normalized_arr("subscription_arr_usd")).alias("arr"),
            F.greatest(known_from, "first").alias("lo"),
            F.least(known_to, "last").alias("hi"),
        )
        .where("arr > 0 and lo <= hi and end_date >= lo")
    )
    nothing = F.lit(0).cast("decimal(18,4)")

    def event(day: Column, later: int, ended: Column | None = None) -> Column:
        columns = day.alias("day"), F.lit(later).alias("later"), F.coalesce(ended, nothing).alias("arr") if ended is not None else nothing.alias("arr")
        return F.struct(*columns, F.lit(int(ended is not None)).alias("ended"))

    before_end = F.least("hi", F.date_sub("end_date", 1))
    rules_out = F.when(F.col("lo") <= before_end, F.array(event(F.col("lo"), 1), event(F.date_add(before_end, 1), -1)))
    ends = F.when(F.col("end_date") <= F.col("hi"), F.array(event(F.col("end_date"), 0, F.col("arr"))))
    none = F.array().cast("array<struct<day:date,later:int,arr:decimal(18,4),ended:int>>")
    events = versions.select("account_id", "product_line", F.explode(F.concat(F.coalesce(rules_out, none), F.coalesce(ends, none))).alias("e"))
    days = events.select("account_id", "product_line", "e.*").groupBy("account_id", "product_line", "day")
    days = days.agg(F.sum("later").alias("later"), F.sum("arr").alias("arr"), F.sum("ended").alias("ended"))
    later = F.sum("later").over(Window.partitionBy("account_id", "product_line").orderBy("day"))
    return (
        days.withColumn("later", later)
        .where("ended > 0 and later = 0")
        .select(
            "account_id",
            "product_line",
            F.col("day").alias("end_date"),
            F.timestamp_seconds(F.unix_date(F.date_add("day", due)).cast("long") * 86400).alias("due_at"),
            to_double("arr").alias("lapsed_arr"),
        )
    )


def stream_renewal_alerts(spark: SparkSession, records: DataFrame, data_dir: str, paths: StreamPaths, wait_days: int = 30) -> DataFrame:
    """Read the feed to its end and raise the alerts that fell due; returns all raised so far.

    ``records`` are the subscriptions stored before the feed began.  Each alert
    is stored once.  A run that was stopped may be repeated: it goes on where
    the feed was left and replaces the alerts of the same state of the feed.
    """
    changes = stream_dedup_updates(spark, data_dir, StreamPaths(f"{paths.sink}/changes", paths.checkpoint))
    alerts = overdue_renewals(records, changes, wait_days)
    batches = [int(n.removeprefix("batch_id=")) for n in child_names(spark, f"{paths.sink}/changes") if n.startswith("batch_id=")]
    root = f"{paths.sink}/alerts"
    if batches:
        append_new(alerts.withColumn(DAY, F.date_add("end_date", wait_days + 1)), max(batches), root, ALERT_KEYS)
    return read_batches(spark, root, alerts.schema)
