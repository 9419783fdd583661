"""Parquet inputs, read with their declared schemas.

Reading with an explicit schema skips footer inference and pins the types the
rest of the job relies on; Catalyst still prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrlens.sources.schemas import (
    CHECK_SUITE_SCHEMA,
    RAW_SUBSCRIPTION_SCHEMA,
    SUBSCRIPTION_FILE_LINE_SCHEMA,
    SUBSCRIPTION_UPDATE_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_subscription_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_records", RAW_SUBSCRIPTION_SCHEMA)


def read_subscription_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_updates", SUBSCRIPTION_UPDATE_SCHEMA)


def read_subscription_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_files", SUBSCRIPTION_FILE_LINE_SCHEMA)


def read_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "check_suite", CHECK_SUITE_SCHEMA)
