"""Substring de-duplication: remove passages of words that an earlier text already has.

Windows of consecutive words are grouped by minimiser.  Consecutive windows
with the same minimiser travel as one packed string to the bucket of that
minimiser; there they are unpacked and sorted, so that equal windows lie side
by side and all but the first can be told exactly.  The sort is Spark's own
and spills to disk, so a bucket may be larger than memory.  The strings of a
very common minimiser are not brought together but compared by hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.llm.arrays import covered
from arrlens.llm.window_runs import (
    contested_grams,
    contested_texts,
    cut_runs,
    separate_texts,
    shared_runs,
    span_places,
    spread_repeats,
    with_spans,
    word_values,
)


def _words_of(text: bytes):
    words = text.split()
    return lambda first, count: b" ".join(words[first : first + count])


def _later_windows(packed: DataFrame, window: int) -> DataFrame:
    """Of the windows packed in the texts, those that also start earlier, as spans of one window."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, docs, firsts = [], [], []
            for doc, first, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "first", "text")), strict=True):
                words = text.split(b" ")
                count = len(words) - window + 1
                windows += [b" ".join(words[i : i + window]) for i in range(count)]
                docs += [doc] * count
                firsts += range(first, first + count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows, pa.binary()), pa.array(docs, pa.int64()), pa.array(firsts, pa.int64())], ["window", "doc", "first"]
            )

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = pa.array([None], pa.binary())
        for batch in batches:
            if batch.num_rows:
                column = batch.column(0)
                before = pa.concat_arrays([last, column[:-1]])
                again = batch.filter(pc.fill_null(pc.equal(column, before), False))
                last = pa.array([column[-1].as_py()], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [again.column(1), again.column(2), pa.array([1] * again.num_rows, pa.int64())], ["doc", "first", "windows"]
                )

    return (
        packed.repartition("gram")
        .mapInArrow(unpack, "window binary, doc long, first long")
        .sortWithinPartitions("window", "doc", "first")
        .mapInArrow(later, "doc long, first long, windows long")
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, gram: int = 6, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the words of passages that occur earlier in the corpus.

    A word is removed if any ``window`` consecutive words around it, as they
    stand in the input, also start earlier: in a document with a smaller id or
    further up in the same one.  ``gram`` is the length of a minimiser.

    Returns the id, ``n_words``, ``n_removed`` and ``kept_text``, the remaining
    words joined by single spaces.  A null or empty text has no words and stays
    empty; texts shorter than a window stay whole.  Rows with the same id count
    as one document, so a row repeated with its id removes nothing; a null id
    sorts first, and different texts without an id are different documents.  Other columns are ignored.
    """
    texts = separate_texts(documents, id_column, text_column)
    shared, kinds = shared_runs(cut_runs(texts, word_values, window, gram))
    copies = (
        shared.join(kinds.where("times > 1").select("gram", "run", "at"), ["gram", "run"])
        .where((F.col("doc") != F.col("at.doc")) | (F.col("first") != F.col("at.first")))
        .select("doc", "first", "windows")
    )
    several, many = contested_grams(kinds)
    spans = copies.unionByName(_later_windows(contested_texts(texts, kinds, several, _words_of, window - 1), window))
    if many is not None:
        common = contested_texts(texts, kinds, many, _words_of, window - 1)
        spans = spans.unionByName(spread_repeats(common, word_values, window, gram, keep_first=True))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, firsts, windows = span_places(batch.column(2))
            sizes, removed, kept = [], [], []
            for i, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                a, b = bounds[i], bounds[i + 1]
                if b > a:
                    gone = covered(firsts[a:b], firsts[a:b] + windows[a:b] + window - 1, len(words))
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["row", "n_words", "n_removed", "kept_text"],
            )

    row = texts.schema["row"].dataType.simpleString()
    kept = with_spans(texts, spans).mapInArrow(keep, f"row {row}, n_words long, n_removed long, kept_text string")
    return kept.select("row.*", "n_words", "n_removed", "kept_text")
