"""Repeated windows of a corpus: the shuffles that both passage-removal operators share.

1. Every document is cut into runs of consecutive windows that share a
   minimiser (see ``arrays.window_runs``).  Only hashes and positions travel.
2. Runs whose minimiser occurs once in the corpus hold no repeated window and
   go no further; in most corpora that is nearly everything.
3. Runs with equal content are counted together before they are shuffled, so
   a passage with millions of copies is one row from each task.
4. Only where one minimiser stands in different surroundings must texts be
   compared.  One text of each kind is cut from its document for that.
5. A minimiser with very many surroundings is too much for one task.  Its texts
   are compared range by range instead (see ``spread_repeats``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.llm.arrays import BYTE_VALUES, SequenceHash, find_words, row_blocks, text_bytes, window_runs
from arrlens.sources.catalog import new_work_dir

BLOCK_BYTES = 1 << 17  # small enough for the processor cache
RUN = "doc long, gram long, run long, first long, windows long, anchor long"
#: Stands for a null document id, so that such rows are kept and joined like others.
NO_ID = -(1 << 63)
#: Texts around one minimiser that may meet in a task; with more of them, they are spread over all tasks.
MOST_TOGETHER = 20_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write to the shared work folder and read back: cuts lineage, survives lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text_column).cast("string").alias("text")
    )


def separate_texts(documents: DataFrame, id_column: str, text_column: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Texts by ``doc``, their id; those without one get a key from their text, below nearly all ids, as null sorts first.

    Their id and the columns to ``keep`` stay with them as ``row``.
    """
    key, text = F.col(id_column).cast("long"), F.col(text_column).cast("string")
    own = F.lit(NO_ID) + F.pmod(F.xxhash64(text), F.lit(1 << 48))
    return documents.select(F.coalesce(key, own).alias("doc"), text.alias("text"), F.struct(key.alias(id_column), *keep).alias("row"))


def word_values(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, words = find_words(data, bounds)
    return SequenceHash(BYTE_VALUES[data]).of(starts, ends), words


def byte_values(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], bounds


def cut_runs(texts: DataFrame, values: Callable, window: int, gram: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            data, bounds = text_bytes(batch.column(1))
            for a, b in row_blocks(bounds, BLOCK_BYTES):
                runs = window_runs(*values(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]), window, gram)
                if len(runs["row"]):
                    columns = [docs[a + runs["row"]], *(runs[k] for k in ("gram", "run", "first", "windows", "anchor"))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in columns], ["doc", "gram", "run", "first", "windows", "anchor"]
                    )

    return texts.select("doc", "text").mapInArrow(cut, RUN)


def shared_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose minimiser occurs more than once, and one row for each kind of them.

    A kind has its number of occurrences and, as ``at``, the first of them.
    """
    # Stored, so that the join below can split a minimiser that a large share of all runs have.
    grams = stored(runs.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("gram"), "shared-grams")
    shared = stored(runs.join(grams, "gram"), "shared-runs")
    kinds = shared.groupBy("gram", "run").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "first", "windows", "anchor")).alias("at")
    )
    return shared, stored(kinds, "run-kinds")


def contested_grams(kinds: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The minimisers that occur in runs of several kinds, and apart from them those in very many, if there are any."""
    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    many = several.where(F.col("kinds") > MOST_TOGETHER).select("gram")
    return several.where(F.col("kinds") <= MOST_TOGETHER).select("gram"), None if many.isEmpty() else many


def contested_texts(texts: DataFrame, kinds: DataFrame, grams: DataFrame, cut_text: Callable, extra: int) -> DataFrame:
    """One text for each kind of run that has one of the minimisers ``grams``.

    ``cut_text(data, first, count)`` returns that many values of one document.
    """
    wanted = (
        kinds.join(grams, "gram")
        .select("at.*", "gram", (F.col("times") == 1).alias("alone"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("gram", "first", "windows", "anchor", "alone")).alias("runs"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*(batch.column(i) for i in range(3)), strict=True):
                doc, text = doc.as_py(), cut_text((text.as_py() or "").encode())
                rows = [{"doc": doc, **r, "text": text(r["first"], r["windows"] + extra)} for r in runs.as_py()]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [(c, pa.int64()) for c in ("doc", "gram", "first", "windows", "anchor")] + [("alone", pa.bool_()), ("text", pa.binary())]
    )
    return texts.join(wanted, "doc").select("doc", "text", "runs").mapInArrow(
        cut, "doc long, gram long, first long, windows long, anchor long, alone boolean, text binary"
    )


def _ranges(packed: DataFrame, values: Callable, window: int, step: int) -> DataFrame:
    """The windows ``first`` to ``first + windows`` of each text in ranges of up to ``step``, by their distance to the minimiser.

    ``hull`` is the hash of all values in the range, and ``core`` that of the
    values that every window at such distances has.
    """
    names = ["doc", "gram", "anchor", "first", "windows", "hull", "core"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "gram", "anchor", "first", "windows", "start")}
            data, bounds = text_bytes(batch.column("text"))
            for a, b in row_blocks(bounds, BLOCK_BYTES):
                doc, gram, anchor, first, windows, start = (c[a:b] for c in columns.values())
                sequence, begins = values(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                hashes = SequenceHash(sequence)
                row = np.repeat(np.arange(b - a), windows)
                place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + first[row]
                distance = (anchor[row] - place) // step
                new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (distance[1:] != distance[:-1])))
                count = np.diff(np.append(new, len(row)))
                row, place, distance = row[new], place[new], distance[new]
                moved = begins[row] - start[row]  # from places in the document to places in the sequence
                hull = hashes.of(place + moved, place + moved + count - 1 + window)
                middle = anchor[row] + moved - step * distance
                core = hashes.of(middle, middle - step + 1 + window)
                found = [doc[row], gram[row], anchor[row], place, count, hull.view(np.int64), core.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names)

    chosen = packed.select("doc", "gram", "anchor", "first", "windows", "start", "text")
    return chosen.mapInArrow(cut, ", ".join(f"{c} long" for c in names))


def spread_repeats(packed: DataFrame, values: Callable, window: int, gram: int, keep_first: bool) -> DataFrame:
    """Spans of the windows in the texts that another text has too, or with ``keep_first`` an earlier one.

    Texts around one minimiser are never brought together.  Their windows are
    cut into ranges; equal ranges are found by their hashes, together with that
    of the minimiser.  Of different ranges only those with an equal core can
    share a window, and these alone are compared window by window.
    """

    def repeats(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
        ranges = stored(ranges, "window-ranges")
        kinds = ranges.groupBy("gram", "hull").agg(
            F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "first", "windows", "anchor", "core")).alias("at")
        )
        kinds = stored(kinds, "range-kinds")
        again = ranges.join(kinds.where("times > 1").select("gram", "hull", "at"), ["gram", "hull"])
        if keep_first:
            again = again.where((F.col("doc") != F.col("at.doc")) | (F.col("first") != F.col("at.first")))
        return again.select("doc", "first", "windows"), kinds.select("gram", "at.*")

    packed = stored(packed.withColumn("start", F.col("first")), "common-texts")
    whole, kinds = repeats(_ranges(packed, values, window, max(1, round((window - gram + 1) ** 0.5))))
    cores = kinds.groupBy("gram", "core").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("gram", "core")
    unsettled = kinds.join(cores, ["gram", "core"]).select("doc", "anchor", "first", "windows")
    single, _ = repeats(_ranges(packed.drop("first", "windows").join(unsettled, ["doc", "anchor"]), values, window, 1))
    return whole.unionByName(single)


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document with the runs of its windows that must go, as ``spans``."""
    listed = spans.groupBy("doc").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))
    return texts.join(listed, "doc", "left").select("row", "text", "spans")


def span_places(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of each row's spans, and the first window and number of windows of all spans."""
    lengths = np.array([len(x) if x.is_valid else 0 for x in column], dtype=np.int64)
    flat = column.flatten()
    return (
        np.concatenate([[0], np.cumsum(lengths)]),
        flat.field(0).to_numpy(zero_copy_only=False),
        flat.field(1).to_numpy(zero_copy_only=False),
    )
