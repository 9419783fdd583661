"""Ready-made jobs over a data folder that holds ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrlens.llm.decontamination import find_benchmark_passages
from arrlens.llm.html_text import extract_text
from arrlens.llm.language import fit_language_model, identify_language
from arrlens.llm.mixing import documents_in_training_order, mix_sources
from arrlens.llm.passages import remove_repeated_passages
from arrlens.llm.phrases import mine_collocations
from arrlens.llm.quality import fit_quality_model, score_quality
from arrlens.llm.simhash import near_duplicate_groups
from arrlens.llm.suffixes import remove_repeated_strings
from arrlens.llm.token_alignment import align_tokenizers
from arrlens.llm.toxicity import fit_toxicity_model, score_toxicity
from arrlens.llm.url_filter import filter_urls

#: Sections of sites by language: English pages of one site only, and no Spanish or French ones under ``net``.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in every document once passages of 20 words that occur earlier are gone."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left in every document once strings of 400 bytes that occur elsewhere are gone."""
    kept = remove_repeated_strings(table(spark, data_dir, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document, and when, if sources are mixed by weights 1, 2, 3 in turn."""
    mixed = mix_sources(table(spark, data_dir, "documents"), weights=(1, 2, 3), most_rounds=3)
    return documents_in_training_order(mixed).select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or nearly."""
    return find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), shingle=3, distance=2)


def _share(column: str, parts: int) -> Column:
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labelled ones are held out of training."""
    documents = table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(_share("doc_id", 4) != 2))
    return identify_language(documents, model).select("doc_id", (_share("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the labels are held out of training."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity_model(documents, labels.where(_share("doc_id", 4) != 2))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", (_share("doc_id", 4) == 2).alias("held_out"), "score", "predicted", "offending")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality; a fifth of the labels are held out of training."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality_model(documents, labels.where(_share("doc_id", 5) != 0))
    return score_quality(documents, model).select("doc_id", (_share("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut every document, and how well their tokens correspond."""
    return align_tokenizers(table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return mine_collocations(table(spark, data_dir, "documents"), least=10, longest=3, most=2000, inside=50)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by its url."""
    return filter_urls(table(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
