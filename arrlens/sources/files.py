"""Small file-system helpers that go through Hadoop, so they work on any store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(jpath)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself."""
    jpath, fs = _fs(spark, path)
    fs.delete(jpath, True)
