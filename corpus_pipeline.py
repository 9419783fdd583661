"""From raw documents to an ordered training mix, in five stages.

Each stage gets the documents that the one before it kept, writes its result
as Parquet in the shared work folder, and the next stage reads that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrlens.llm.decontamination import find_benchmark_passages
from arrlens.llm.language import UNDETERMINED, fit_language_model, identify_language
from arrlens.llm.mixing import mix_sources, training_order
from arrlens.llm.simhash import near_duplicate_groups
from arrlens.llm.suffixes import remove_repeated_strings
from arrlens.llm.window_runs import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row``, a hash of all columns: ids may be null or repeated, and only equal rows share a key."""
    return docs.withColumn("row", F.xxhash64(*COLUMNS, *(F.col(c).isNull() for c in COLUMNS)))


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language and drop those in which none can be told.

    If no document has a language to learn from, all that have a letter stay as they are.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    docs = with_row_key(docs)
    found = identify_language(docs, model, id_column="row").where(F.col("lang_pred") != UNDETERMINED)
    return docs.join(found.select("row", "lang_pred").dropDuplicates(["row"]), "row").withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id; a null id is smaller than any other."""
    docs = with_row_key(docs)
    groups = near_duplicate_groups(docs, shingle=3, distance=2, id_column="row").select("row", "component_id").distinct()
    first = groups.join(docs.select("row", "doc_id").distinct(), "row").groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    return docs.join(first.select("first.row"), "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take strings of 200 bytes that occur more than once out of all texts but one; every document stays.

    That is less than fifty words usually fill, so a repeated passage of that
    length goes.  One occurrence stays, so near copies don't empty each other.
    """
    kept = remove_repeated_strings(with_row_key(docs), length=200, gram=50, id_column="row", keep=("doc_id", "lang", "source"), keep_first=True)
    text = F.coalesce(F.try_validate_utf8("kept"), F.make_valid_utf8("kept"))
    return kept.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exactly or nearly."""
    docs = with_row_key(docs)
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="row").select("row").distinct()
    return docs.join(found, "row", "left_anti").select(*COLUMNS)


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources and sort the documents by when they are trained on, from 0 to 1.

    A document has a row for each time; ``words`` says how many words of its text, from the first, are taken then.
    """
    return training_order(mix_sources(docs, keep=("text", "lang", "n_chars")))


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("repeated strings", without_repeated_strings),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", in_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
