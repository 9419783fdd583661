"""Publishing to and reading from the Spark catalog, and the job's work folder.

Views expose staged and quarantined records by name without storing them;
tables store the fact table and the audit trail.  Jobs that need scratch or
checkpoint space take it from ``spark.checkpoint.dir`` so that on a cluster
everything lands on shared storage; published tables live in the warehouse.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and stored tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  Only a local-mode session with neither set gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage"
            )
        root = tempfile.mkdtemp(prefix="arrlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/arrlens/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write to the shared work folder and read back, so that later steps do not compute it again."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by pointing it at the work root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it is missing.

    When no location is given and the catalog has no such database yet, the
    database is placed in a folder of its own in the warehouse, so that clearing
    the work folder loses no published table and a session whose catalog forgets
    its databases never collides with files an earlier session left behind.
    """
    if spark.catalog.databaseExists(database):
        return
    if location is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        location = f"{warehouse}/{database}-{uuid.uuid4().hex}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def qualified(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, name: str, database: str | None = None) -> None:
    """Store a DataFrame as a catalog table, replacing the previous one in full."""
    if database:
        ensure_database(df.sparkSession, database)
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified(database, name))


def read_published(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a published table or view for reporting."""
    return spark.table(qualified(database, name) if database else name)


def store_failures(failures: DataFrame, audit_database: str, check_name: str) -> None:
    """Replace a check's audit table with its failing rows, even when there are none."""
    ensure_database(failures.sparkSession, audit_database)
    failures.write.mode("overwrite").format("parquet").saveAsTable(
        qualified(audit_database, check_name)
    )


def read_audit_tables(
    spark: SparkSession, audit_database: str, rule_names: list[str]
) -> dict[str, DataFrame]:
    """The stored failures of the listed rules that have a table; others are skipped."""
    found = {}
    for name in rule_names:
        if spark.catalog.tableExists(f"{audit_database}.{name}"):
            found[name] = spark.table(qualified(audit_database, name))
    return found


__all__ = [
    "ensure_checkpoint_dir",
    "ensure_database",
    "new_work_dir",
    "publish_table",
    "publish_view",
    "qualified",
    "read_audit_tables",
    "read_published",
    "stored",
    "store_failures",
    "work_root",
]
