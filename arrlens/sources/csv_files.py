"""CSV exports of subscription periods.

Exports are headered CSV files whose column order varies between files, so
fields are bound to columns by the header's names.  Spark's CSV reader
checks a header against a schema by position only, so each line is parsed
with ``from_csv`` into nine text fields and the header of its own file
selects which field feeds which column.  Casts are ANSI casts: a value that
cannot convert, or a header that lacks a column, fails the job.

Line numbers are recovered without funnelling a file through one task:
every file block is read in parallel, rows are numbered within their block,
and a running sum of block sizes per file gives each block's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrlens.sources.schemas import RAW_SUBSCRIPTION_SCHEMA

_FIELDS = ", ".join(f"f{i} string" for i in range(len(RAW_SUBSCRIPTION_SCHEMA.fields)))


def write_csv_exports(lines: DataFrame, out_dir: str) -> None:
    """Write each ``file_name``'s lines, in ``line_no`` order, as one text file.

    Files land in one folder per file name (``file_name=<name>/``); all lines
    of a file go to one writer task, in order.
    """
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("line", "file_name")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(out_dir)
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every text line under ``path`` with ``file_name``, ``file_path`` and 1-based ``line_no``."""
    text = spark.read.schema("value string, file_name string").text(path)
    rows = text.select(
        "value",
        "file_name",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    blocks = rows.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("block_rows")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file_path",
        "block_start",
        "first_row_id",
        F.coalesce(F.sum("block_rows").over(earlier), F.lit(0)).alias("offset"),
    )
    return rows.join(offsets, ["file_path", "block_start"]).select(
        "file_name",
        "file_path",
        (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1).cast("int").alias("line_no"),
        "value",
    )


def read_subscription_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed raw rows of every CSV export under ``path``, with file name and line number.

    Line 1 of each file is its header; empty lines are skipped; surrounding
    double quotes are removed and an empty field is null.
    """
    lines = numbered_lines(spark, path).where(F.col("value") != "")
    parsed = lines.select(
        "file_name",
        "file_path",
        "line_no",
        F.from_csv("value", _FIELDS, {"mode": "FAILFAST"}).alias("r"),
    ).select(
        "file_name",
        "file_path",
        "line_no",
        F.array(*[F.col(f"r.f{i}") for i in range(len(RAW_SUBSCRIPTION_SCHEMA.fields))]).alias("fields"),
    )
    headers = parsed.where(F.col("line_no") == 1).select("file_path", F.col("fields").alias("header"))
    data = parsed.where(F.col("line_no") > 1).join(headers, "file_path")

    def field(name: str) -> F.Column:
        pos = F.array_position("header", name)
        missing = F.raise_error(F.concat(F.lit(f"CSV header lacks column {name}: "), F.col("file_name")))
        return F.when(pos > 0, F.element_at("fields", pos.cast("int"))).otherwise(missing)

    def typed(name: str, kind: str) -> F.Column:
        raw = field(name)
        if kind == "date":
            return F.to_date(raw, "yyyy-MM-dd").alias(name)
        return raw.cast(kind).alias(name)

    kinds = {f.name: f.dataType.simpleString() for f in RAW_SUBSCRIPTION_SCHEMA.fields}
    return data.select(
        "file_name",
        "line_no",
        *[typed(name, kind) for name, kind in kinds.items()],
    )
