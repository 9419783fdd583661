"""Incremental refresh of the stored fact table.

The table is partitioned by a hash bucket of the account id.  Its rows carry a
digest of all that their bucket was computed from: the staged periods of the
bucket's accounts and the calendar's last month.  A refresh compares these
digests with those of the records it is given, and computes and rewrites only
the buckets that differ (dynamic partition overwrite).  A digest is stored in
the files it describes, so a refresh that was stopped is finished by the next
one, and one that has nothing to do writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrlens.functions.columns import month_start
from arrlens.operators.arr import monthly_arr_fact
from arrlens.operators.changes import merge_subscription_updates
from arrlens.operators.staging import stage_subscriptions
from arrlens.operators.sweep import key_bucket
from arrlens.sources.catalog import ensure_database, qualified, stored
from arrlens.sources.schemas import FACT_COLUMNS

BUCKET = "account_bucket"
DIGEST = "source_digest"
FACT_TABLE = "fct_monthly_arr"
PERIOD = ["account_id", "start_date", "end_date", "arr_usd"]


def account_bucket(column: str = "account_id", buckets: int = 64) -> Column:
    return key_bucket(column, buckets=buckets)


def bucket_digests(staged: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket with a digest of its periods, in any order, and of the calendar's end."""
    totals = staged.groupBy(account_bucket("account_id", buckets).alias(BUCKET)).agg(
        F.sum(F.xxhash64(*PERIOD).cast("decimal(20,0)")).alias("total"),
        F.count(F.lit(1)).alias("periods"),
        month_start(F.max("end_date")).alias("last_month"),
    )
    calendar_end = F.max("last_month").over(Window.partitionBy(F.lit(0)))
    return totals.select(BUCKET, F.xxhash64("total", "periods", calendar_end, F.lit(buckets)).alias(DIGEST))


def _stored_digests(spark: SparkSession, table: str) -> dict[int, set[int]]:
    found: dict[int, set[int]] = {}
    for row in spark.table(table).select(BUCKET, DIGEST).distinct().collect():
        found.setdefault(row[BUCKET], set()).add(row[DIGEST])
    return found


def _overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def refresh_fact(records: DataFrame, database: str, table_name: str = FACT_TABLE, buckets: int = 64) -> list[int]:
    """Bring the stored fact table to what a full build over ``records`` gives; returns the buckets rewritten.

    A table that doesn't exist yet, or has no digests, is built in full.  At
    most one row per bucket reaches the driver.
    """
    spark = records.sparkSession
    ensure_database(spark, database)
    table = qualified(database, table_name)
    staged = stored(stage_subscriptions(records).select(*PERIOD), "refresh-periods")
    wanted = {row[BUCKET]: row[DIGEST] for row in bucket_digests(staged, buckets).collect()}
    own_bucket = account_bucket("account_id", buckets).alias(BUCKET)
    if not spark.catalog.tableExists(f"{database}.{table_name}") or DIGEST not in spark.table(table).columns:
        empty = monthly_arr_fact(staged).select(*FACT_COLUMNS, F.lit(0).cast("long").alias(DIGEST), own_bucket).limit(0)
        spark.createDataFrame([], empty.schema).write.mode("overwrite").format("parquet").partitionBy(BUCKET).saveAsTable(table)

    held = _stored_digests(spark, table)
    stale = [(bucket, digest) for bucket, digest in wanted.items() if held.get(bucket) != {digest}]
    if stale:
        digests = F.broadcast(spark.createDataFrame(stale, f"{BUCKET} int, {DIGEST} long"))
        members = staged.withColumn(BUCKET, own_bucket).join(digests, BUCKET, "left_semi").drop(BUCKET)
        # Tasks that each hold one bucket write few files; otherwise every task would write to every bucket.
        fact = monthly_arr_fact(members, calendar_source=staged, buckets=buckets).select(*FACT_COLUMNS, own_bucket)
        _overwrite_partitions(fact.join(digests, BUCKET).select(*FACT_COLUMNS, DIGEST, BUCKET), table)
        held = _stored_digests(spark, table)
    # A bucket without fact rows has nothing to overwrite its old ones with.
    for bucket in held:
        if held[bucket] != {wanted.get(bucket)}:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({BUCKET} = {int(bucket)})")
    return sorted(bucket for bucket, _ in stale)


def refresh_changed_accounts(
    records: DataFrame, updates: DataFrame, database: str, table_name: str = FACT_TABLE, buckets: int = 64
) -> DataFrame:
    """Bring the stored fact table up to date with the records and the change feed.

    Returns the stored table's fact columns, equal to a full rebuild over the merged records.
    """
    refresh_fact(merge_subscription_updates(records, updates), database, table_name, buckets)
    return records.sparkSession.table(qualified(database, table_name)).select(*FACT_COLUMNS)
