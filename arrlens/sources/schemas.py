"""Declared schemas of the raw inputs and of the published tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine columns of a raw subscription period, as the billing side delivers them.
RAW_SUBSCRIPTION_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("subscription_id", StringType()),
        StructField("subscription_quantity", IntegerType()),
        StructField("subscription_deal_close_date", DateType()),
        StructField("subscription_product_line", StringType()),
        StructField("subscription_status", StringType()),
        StructField("subscription_start_date", DateType()),
        StructField("subscription_end_date", DateType()),
        StructField("subscription_arr_usd", DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SUBSCRIPTION_SCHEMA.fields]

# Change feed: arrival metadata followed by the nine raw columns.
SUBSCRIPTION_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("changed_at", TimestampType()),
        StructField("change_type", StringType()),
        *RAW_SUBSCRIPTION_SCHEMA.fields,
    ]
)

# CSV exports stored one text line per row.
SUBSCRIPTION_FILE_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

CHECK_SUITE_SCHEMA = StructType(
    [
        StructField("check_id", LongType()),
        StructField("check_name", StringType()),
        StructField("target_table", StringType()),
        StructField("check_kind", StringType()),
        StructField("columns", ArrayType(StringType())),
        StructField("accepted_values", ArrayType(StringType())),
        StructField("predicate", StringType()),
        StructField("severity", StringType()),
    ]
)

# Typed and renamed subscription record (staged, audited and quarantined rows).
TYPED_SUBSCRIPTION_SCHEMA = StructType(
    [
        StructField("account_id", IntegerType()),
        StructField("subscription_id", StringType()),
        StructField("subscription_quantity", IntegerType()),
        StructField("deal_close_date", DateType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("product_line", StringType()),
        StructField("status", StringType()),
        StructField("arr_usd", DoubleType()),
    ]
)
TYPED_COLUMNS = [f.name for f in TYPED_SUBSCRIPTION_SCHEMA.fields]

QUARANTINE_SCHEMA = StructType(
    [StructField("quarantine_reason", StringType()), *TYPED_SUBSCRIPTION_SCHEMA.fields]
)

FACT_SCHEMA = StructType(
    [
        StructField("account_id", IntegerType()),
        StructField("date_month", DateType()),
        StructField("monthly_arr", DoubleType()),
        StructField("previous_month_arr", DoubleType()),
        StructField("arr_change", DoubleType()),
        StructField("is_active", BooleanType()),
        StructField("change_category", StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
