"""Applying the subscription change feed to the stored records.

Within the feed, the latest arrival per subscription id wins (ties by the
larger update id); repeated deliveries of an update are identical rows and
collapse in the same aggregation.  ``max_by`` is combined map-side, so an id
that changes very often still shuffles one partial result per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.sources.schemas import RAW_COLUMNS


def winning_changes(updates: DataFrame) -> DataFrame:
    """One row per subscription id: its winning change, all feed columns."""
    cols = [c for c in updates.columns if c != "subscription_id"]
    order = F.struct("received_at", "update_id")
    return updates.groupBy("subscription_id").agg(
        F.max_by(F.struct(*cols), order).alias("_w")
    ).select("subscription_id", "_w.*").select(*updates.columns)


def merge_subscription_updates(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the feed into the records: the winning change replaces every row of
    its id; a winning delete removes the id.  Rows of ids the feed never names
    are kept unchanged, repeats included.  Applying the same feed twice gives
    the same rows as once.
    """
    winners = winning_changes(updates)
    untouched = records.join(winners.select("subscription_id"), "subscription_id", "left_anti")
    upserts = winners.where(F.col("change_type") != "delete").select(*RAW_COLUMNS)
    return untouched.select(*RAW_COLUMNS).unionByName(upserts)
