"""Profiles of the raw feed: copies, conflicting versions, skew, distinct ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrlens.operators.quality import AuditRule, DEFAULT_AUDIT_RULES
from arrlens.operators.staging import staging_condition
from arrlens.sources.schemas import RAW_COLUMNS


def exact_duplicate_records(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all nine columns (null equals null), with size."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def conflicting_subscription_versions(raw: DataFrame) -> DataFrame:
    """Subscription ids delivered with at least two distinct row versions.

    Versions are first de-duplicated per (id, row) -- a map-side combinable
    aggregation -- and then counted per id, so a heavily repeated id never
    sends all of its raw rows to one task.
    """
    versions = (
        raw.where(F.col("subscription_id").isNotNull())
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy("subscription_id")
        .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") > 1)
    )


def accounts_by_record_count(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most raw records and their share of all records."""
    total = raw.select(F.count(F.lit(1))).scalar()
    top = (
        raw.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .orderBy(F.desc("n_records"), "account_id")
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n_records"), "account_id"))
    return top.select(
        rank.cast("int").alias("rank_no"),
        "account_id",
        "n_records",
        (F.col("n_records") / total).alias("share"),
    )


def approx_distinct_subscription_ids(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct subscription ids."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct("subscription_id", rsd).cast("double").alias("distinct_ids_estimate"),
    )


def staging_reconciliation(raw: DataFrame, rules: tuple[AuditRule, ...] = DEFAULT_AUDIT_RULES) -> DataFrame:
    """Each raw row's outcome -- staged, quarantined or dropped -- counted."""
    broken = F.lit(False)
    for r in rules:
        broken = broken | F.coalesce(F.expr(r.condition), F.lit(False))
    outcome = (
        F.when(F.coalesce(staging_condition(), F.lit(False)), "staged")
        .when(broken, "quarantined")
        .otherwise("dropped")
    )
    return raw.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))
