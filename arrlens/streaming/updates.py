"""Streaming jobs over the change feed.

The feed is read with its declared schema, whether it is one file or a folder
that gains files.  Updates may arrive in any order.  Repeated deliveries of an
update are identical, received-at time included, so a batch drops those that
it repeats itself and those that the sink already has for the same day;
nothing is dropped for being late.  Jobs that keep the latest change of each
subscription need no such step.

Every batch writes a folder named after its id, so a batch replayed after a
stop replaces its own output instead of adding to it.  Progress is kept in a
checkpoint folder; restarting with the same folders resumes where the last
run stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from arrlens.operators.changes import merge_subscription_updates
from arrlens.operators.quality import DEFAULT_AUDIT_RULES, AuditRule
from arrlens.functions.columns import normalized_arr
from arrlens.operators.staging import staging_condition
from arrlens.plans.refresh import FACT_TABLE, refresh_fact
from arrlens.sources.files import child_names
from arrlens.sources.schemas import FACT_COLUMNS, RAW_COLUMNS, SUBSCRIPTION_UPDATE_SCHEMA
from arrlens.sources.tables import table_path
from arrlens.streaming.state import ChangeState

DAY = "received_day"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    sink: str
    checkpoint: str


def read_update_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed of ``data_dir`` as a stream, with its declared schema."""
    reader = spark.readStream.schema(SUBSCRIPTION_UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only as a pattern may the path be a single file as well as a folder.
    path = table_path(data_dir, "subscription_updates")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def upserts(updates: DataFrame) -> DataFrame:
    return updates.where(F.col("change_type") != "delete")


def late_updates(updates: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Updates whose change happened more than ``max_delay_hours`` before arrival."""
    delay = (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(3_600_000_000.0)
    return updates.where(F.col("changed_at").isNotNull() & (delay > max_delay_hours)).select(
        "update_id", "subscription_id", "changed_at", "received_at", delay.alias("delay_hours")
    )


def staged_updates(updates: DataFrame) -> DataFrame:
    """Upserts staged exactly as raw records are staged, with arrival metadata."""
    return upserts(updates).where(staging_condition()).select(
        "update_id",
        "received_at",
        "change_type",
        F.col("account_id").cast("int").alias("account_id"),
        "subscription_id",
        "subscription_quantity",
        F.col("subscription_deal_close_date").alias("deal_close_date"),
        F.col("subscription_start_date").alias("start_date"),
        F.col("subscription_end_date").alias("end_date"),
        F.col("subscription_product_line").alias("product_line"),
        F.col("subscription_status").alias("status"),
        normalized_arr("subscription_arr_usd").alias("arr_usd"),
    )


def rule_failures(updates: DataFrame, rules: Sequence[AuditRule] = DEFAULT_AUDIT_RULES) -> DataFrame:
    """Upserts breaking each rule, one row per update and broken rule."""
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(F.expr(r.condition), F.lit(False)), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    return upserts(updates).select(F.explode(reasons).alias("quarantine_reason"), *updates.columns)


# ---------------------------------------------------------------------------
# Sinks


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()


def start_file_sink(df: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a parquet folder through the exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("path", paths.sink).option(
        "checkpointLocation", paths.checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_batch_writer(df: DataFrame, paths: StreamPaths, write, output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders under ``root`` (empty with ``schema`` when none exist)."""
    return _stored_batches(spark, root, schema).select(*schema.names)


def _stored_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    parts = StructType([*schema, StructField("batch_id", LongType()), StructField(DAY, DateType())])
    if not any(n.startswith("batch_id=") for n in child_names(spark, root)):
        return spark.createDataFrame([], parts)
    return spark.read.schema(parts).option("basePath", root).parquet(root)


def append_new(rows: DataFrame, batch_id: int, root: str, keys: Sequence[str] = ("update_id",)) -> None:
    """Store the batch's rows that neither it nor an earlier batch has already.

    Copies share their day of arrival, so only the stored rows of the days in
    this batch are read.
    """
    stored = _stored_batches(rows.sparkSession, root, rows.drop(DAY).schema)
    days = [r[0] for r in rows.select(DAY).distinct().collect()]
    earlier = stored.where((F.col("batch_id") < batch_id) & F.col(DAY).isin(days)).select(*keys)
    fresh = rows.dropDuplicates(list(keys)).join(earlier, list(keys), "left_anti").select(*rows.columns)
    fresh.write.mode("overwrite").partitionBy(DAY).parquet(batch_folder(root, batch_id))


def arrival_day(updates: DataFrame) -> DataFrame:
    return updates.withColumn(DAY, F.to_date("received_at"))


# ---------------------------------------------------------------------------
# Jobs


def _collect_new(spark: SparkSession, data_dir: str, paths: StreamPaths, pick: Callable, keys: Sequence[str] = ("update_id",)) -> DataFrame:
    """Run the feed to its end, storing what ``pick`` takes of each distinct update."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(pick(arrival_day(batch)), batch_id, paths.sink, keys)

    run_to_end(start_batch_writer(read_update_stream(spark, data_dir), paths, write))
    empty = pick(arrival_day(spark.createDataFrame([], SUBSCRIPTION_UPDATE_SCHEMA)))
    return _stored_batches(spark, paths.sink, empty.drop(DAY).schema)


def stream_dedup_updates(spark: SparkSession, data_dir: str, paths: StreamPaths) -> DataFrame:
    return _collect_new(spark, data_dir, paths, lambda updates: updates).select(*SUBSCRIPTION_UPDATE_SCHEMA.names)


def stream_late_updates(spark: SparkSession, data_dir: str, paths: StreamPaths) -> DataFrame:
    found = _collect_new(spark, data_dir, paths, lambda updates: arrival_day(late_updates(updates)))
    return found.drop("batch_id", DAY)


def stream_stage_updates(spark: SparkSession, data_dir: str, paths: StreamPaths) -> DataFrame:
    """Append staged upserts to ``<sink>/staged`` and rule failures to ``<sink>/quarantine``."""
    staged_root, quarantine_root = f"{paths.sink}/staged", f"{paths.sink}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_new(arrival_day(staged_updates(batch)), batch_id, staged_root)
        append_new(arrival_day(rule_failures(batch)), batch_id, quarantine_root, ("update_id", "quarantine_reason"))
        batch.unpersist()

    run_to_end(start_batch_writer(read_update_stream(spark, data_dir), paths, write))
    empty = staged_updates(spark.createDataFrame([], SUBSCRIPTION_UPDATE_SCHEMA))
    return read_batches(spark, staged_root, empty.schema)


def stream_quarantine_counts(spark: SparkSession, data_dir: str, paths: StreamPaths) -> DataFrame:
    """Distinct updates failing each rule, counted over all that the sink has so far."""

    def failures(updates: DataFrame) -> DataFrame:
        return rule_failures(updates).select("quarantine_reason", "update_id", DAY)

    failed = _collect_new(spark, data_dir, paths, failures, ("update_id", "quarantine_reason"))
    return failed.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("records"))


def stream_updates_per_day(spark: SparkSession, data_dir: str, paths: StreamPaths) -> DataFrame:
    """Distinct updates per received day and change type, over all that the sink has so far."""
    seen = _collect_new(spark, data_dir, paths, lambda updates: updates.select("update_id", "change_type", DAY))
    return seen.groupBy(DAY, "change_type").agg(F.count(F.lit(1)).alias("updates"))


def stream_late_update_windows(
    spark: SparkSession, data_dir: str, paths: StreamPaths, watermark: str = "2 days"
) -> DataFrame:
    """Hourly counts of changes by event time (changed_at).

    The watermark trails the latest change seen by ``watermark``; a change
    older than that arrives too late and is discarded, and an hour is
    emitted once the watermark has passed its end.
    """
    stream = (
        read_update_stream(spark, data_dir)
        .where(F.col("changed_at").isNotNull())
        .withWatermark("changed_at", watermark)
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("changed_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "changes")
    )
    run_to_end(start_file_sink(stream, paths))
    return spark.read.schema("window_start timestamp, window_end timestamp, changes bigint").parquet(paths.sink)


def stream_subscription_state(
    spark: SparkSession, data_dir: str, paths: StreamPaths, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The current version of every subscription named in the feed.

    A batch rewrites only the buckets of the state that it changes.
    """
    state = ChangeState(spark, paths.sink)
    run_to_end(start_batch_writer(read_update_stream(spark, data_dir, max_files_per_trigger), paths, state.apply))
    columns = ["update_id", "received_at", "change_type", *(c for c in RAW_COLUMNS if c != "subscription_id")]
    return upserts(state.changes()).select("subscription_id", *columns)


def stream_monthly_arr_fact(
    spark: SparkSession,
    records: DataFrame,
    data_dir: str,
    paths: StreamPaths,
    database: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the stored fact table current while the feed streams in.

    The first batch builds the table; each later one recomputes only the
    account buckets that it changes.  Each starts from the records and all
    changes so far, so a batch that runs again after a stop gives the same table.
    """
    state = ChangeState(spark, paths.sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)
        refresh_fact(merge_subscription_updates(records, state.changes()), database)

    run_to_end(start_batch_writer(read_update_stream(spark, data_dir, max_files_per_trigger), paths, write))
    if state.changes().isEmpty():
        refresh_fact(records, database)
    return spark.table(f"{database}.{FACT_TABLE}").select(*FACT_COLUMNS)
