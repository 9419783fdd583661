"""The latest change of every subscription, kept in buckets of subscription ids.

A batch rewrites only the buckets that hold ids it changes, each as a new
version beside the old one.  The newest version of a bucket counts, so a stop
while writing loses nothing, and a batch that runs again starts from the same
versions and replaces its own.  Deletes are kept, so that an older change
that arrives later cannot bring a subscription back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrlens.operators.changes import winning_changes
from arrlens.sources.files import child_names, remove_folder
from arrlens.sources.schemas import SUBSCRIPTION_UPDATE_SCHEMA


class ChangeState:
    """Bucketed state under ``root``; keep the bucket count for as long as the state lives."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root, buckets
        self._written: dict[int, list[int]] = {}

    def _folder(self, bucket: int, version: int) -> str:
        return f"{self.root}/bucket={bucket}/version={version}"

    def _newest(self, before: int | None, buckets: list[int] | None = None) -> list[str]:
        found = []
        for bucket in range(self.buckets) if buckets is None else buckets:
            names = child_names(self.spark, f"{self.root}/bucket={bucket}")
            versions = [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]
            versions = [v for v in versions if before is None or v < before]
            if versions:
                found.append(self._folder(bucket, max(versions)))
        return found

    def changes(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The latest change of each id, as it was before batch ``before`` or as it is now."""
        folders = self._newest(before, buckets)
        reader = self.spark.read.schema(SUBSCRIPTION_UPDATE_SCHEMA)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], SUBSCRIPTION_UPDATE_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch; versions that this run wrote and that two newer ones replace are removed."""
        bucket = F.pmod(F.xxhash64("subscription_id"), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]
        if not touched:
            return
        columns = SUBSCRIPTION_UPDATE_SCHEMA.names
        merged = winning_changes(self.changes(batch_id, touched).unionByName(batch.select(*columns)))
        (
            merged.withColumns({"bucket": bucket, "version": F.lit(batch_id)})
            .repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "version")
            .parquet(self.root)
        )
        for number in touched:
            versions = self._written.setdefault(number, [])
            versions.append(batch_id)
            if len(versions) > 2:
                remove_folder(self.spark, self._folder(number, versions.pop(0)))
