"""Suffix-array de-duplication: remove byte strings that occur more than once.

Sorting every suffix of a corpus would ship each byte hundreds of times, so
suffixes start only at minimisers, of which every string of the given length
has one at a fixed place.  Splitters sampled by Spark range-partition these
suffixes by their leading bytes.  Each bucket sorts its suffixes, and the
reversed texts before them, by multikey quicksort and notes how many leading
bytes neighbours share.  Two strings around minimisers are then equal exactly
if both their halves stay together in the sorted orders.  Suffixes with equal
leading bytes never lie in different buckets, so no string can match across a
boundary.  Where very many suffixes have equal leading bytes, they are not
brought together but compared by hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.llm.arrays import covered
from arrlens.llm.window_runs import (
    byte_values,
    contested_grams,
    contested_texts,
    cut_runs,
    separate_texts,
    shared_runs,
    span_places,
    spread_repeats,
    with_spans,
)

#: Bytes compared at once; the lowest byte of a key says how many of them there are.
STEP = 7
#: Suffixes are sorted in groups of whole leading strings of about so many bytes.
SORT_BYTES = 4 << 20


def _keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The next bytes of each text as one number that sorts like them, an ended text first."""
    got = np.clip(lengths, 0, STEP)
    keys = np.zeros(len(starts), dtype=np.uint64)
    for i in range(STEP):
        byte = np.where(i < got, data[np.minimum(starts + i, len(data) - 1)], 0)
        keys = (keys << np.uint64(8)) | byte.astype(np.uint64)
    return (keys << np.uint64(8)) | got.astype(np.uint64)


def multikey_sort(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the texts, and how many leading bytes each shares with the one before it.

    Texts are split by their next bytes, and only those that still tie are
    looked at further, one step deeper.
    """
    order = np.arange(len(starts))
    common = np.zeros(len(starts), dtype=np.int64)
    tied = np.zeros(len(starts), dtype=np.int64)  # number of the group that each place belongs to
    places, depth = order.copy(), 0
    while len(places):
        texts = order[places]
        keys = _keys(data, starts[texts] + depth, lengths[texts] - depth)
        by = np.lexsort((keys, tied))
        order[places], keys = texts[by], keys[by]
        same_group = np.zeros(len(places), dtype=bool)
        same_group[1:] = tied[1:] == tied[:-1]
        equal = np.zeros(len(places), dtype=bool)
        equal[1:] = same_group[1:] & (keys[1:] == keys[:-1])
        parted = np.flatnonzero(same_group & ~equal)
        a, b = keys[parted - 1], keys[parted]
        shared = np.zeros(len(parted), dtype=np.int64)
        for i in range(1, STEP + 1):
            shared += (a >> np.uint64(64 - 8 * i)) == (b >> np.uint64(64 - 8 * i))
        least = np.minimum(a & np.uint64(255), b & np.uint64(255)).astype(np.int64)
        common[places[parted]] = depth + np.minimum(shared, least)
        ended = (keys & np.uint64(255)) < STEP
        common[places[equal & ended]] = depth + (keys[equal & ended] & np.uint64(255)).astype(np.int64)
        groups = np.cumsum(~equal)
        more = (equal | np.append(equal[1:], False)) & ~ended
        places, tied = places[more], groups[more]
        depth += STEP
    return order, common


def repeated_windows(
    texts: list[bytes], anchors: np.ndarray, length: int, gram: int, order: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Text and place of every string of ``length`` bytes around an anchor that another text has too.

    With an ``order`` of the texts, only an earlier text counts.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    after, shared_after = multikey_sort(data, ends - sizes + anchors, sizes - anchors)
    before, shared_before = multikey_sort(data[::-1], len(data) - (ends - sizes + anchors), anchors)
    which, where = [], []
    for back in range(length - gram + 1):
        fits = (anchors >= back) & (sizes - anchors >= length - back)
        found = np.flatnonzero(fits) if order is None else order[fits[order]]
        if len(found) < 2:
            continue
        right = np.empty(len(texts), dtype=np.int64)
        right[after] = np.cumsum(shared_after < length - back)
        left = np.empty(len(texts), dtype=np.int64)
        left[before] = np.cumsum(shared_before < back)
        both = right[found] * (len(texts) + 1) + left[found]
        by = np.argsort(both, kind="stable")
        equal = both[by][1:] == both[by][:-1]
        again = found[by[np.append(False, equal) if order is not None else np.append(equal, False) | np.append(False, equal)]]
        which.append(again)
        where.append(anchors[again] - back)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *which]), np.concatenate([none, *where])


def _compared(packed: DataFrame, length: int, gram: int, keep_first: bool) -> DataFrame:
    """Spans of windows that other texts have too, of the lone texts, or of all where an earlier text has them."""

    def flagged(rows: list[dict]) -> pa.RecordBatch:
        order = np.lexsort([[r["anchor"] for r in rows], [r["doc"] for r in rows]]) if keep_first else None
        which, where = repeated_windows([r["text"] for r in rows], np.array([r["anchor"] - r["first"] for r in rows]), length, gram, order)
        alone = np.array([keep_first or r["alone"] for r in rows])[which]
        which, where = which[alone], where[alone]
        docs, firsts = (np.array([r[k] for r in rows], dtype=np.int64) for k in ("doc", "first"))
        by = np.lexsort((where, which))
        which, where = which[by], where[by]
        new = np.ones(len(which), dtype=bool)
        new[1:] = (which[1:] != which[:-1]) | (where[1:] != where[:-1] + 1)
        begin = np.flatnonzero(new)
        columns = [docs[which[begin]], firsts[which[begin]] + where[begin], np.diff(np.append(begin, len(which)))]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "first", "windows"])

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > SORT_BYTES and row["lead"] != rows[-1]["lead"]:
                    yield flagged(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["text"])
        if rows:
            yield flagged(rows)

    lead = F.expr(f"substring(text, cast(anchor - first as int) + 1, {gram})")
    return (
        packed.withColumn("lead", lead)
        .repartitionByRange("lead")
        .sortWithinPartitions("lead")
        .mapInArrow(bucket, "doc long, first long, windows long")
    )


def _bytes_of(text: bytes):
    return lambda first, count: text[first : first + count]


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 400,
    gram: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: tuple[str, ...] = (),
    keep_first: bool = False,
) -> DataFrame:
    """Every document without the bytes of strings that occur anywhere else too.

    A byte is removed if any ``length`` consecutive bytes around it, as they
    stand in the input, also start at another place, in the same document or
    in another; every occurrence goes.  With ``keep_first`` only a place in a
    document with a smaller id, or further up in the same one, counts, so that
    the first occurrence stays.  ``gram`` is the length of a minimiser.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed
    stretches) and ``kept``, the remaining bytes joined; as a stretch may begin
    inside a character, these need not be valid UTF-8.  A null text counts as
    empty; texts shorter than ``length`` stay whole.  Rows repeated with their
    id are copies of each other and go like any other copy.  A null id is kept
    as null, and such rows are documents of their own.  The columns named in
    ``keep`` follow the id; others are ignored.
    """
    texts = separate_texts(documents, id_column, text_column, keep)
    shared, kinds = shared_runs(cut_runs(texts, byte_values, length, gram))
    copies = shared.join(kinds.where("times > 1").select("gram", "run", "at"), ["gram", "run"])
    if keep_first:
        copies = copies.where((F.col("doc") != F.col("at.doc")) | (F.col("first") != F.col("at.first")))
    several, many = contested_grams(kinds)
    contested = contested_texts(texts, kinds, several, _bytes_of, length - 1)
    spans = copies.select("doc", "first", "windows").unionByName(_compared(contested, length, gram, keep_first))
    if many is not None:
        common = contested_texts(texts, kinds, many, _bytes_of, length - 1)
        spans = spans.unionByName(spread_repeats(common, byte_values, length, gram, keep_first))

    def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, firsts, windows = span_places(batch.column(2))
            sizes, removed, runs, kept = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                data = (text.as_py() or "").encode()
                sizes.append(len(data))
                a, b = bounds[i], bounds[i + 1]
                spans = 0
                if b > a:
                    gone = covered(firsts[a:b], firsts[a:b] + windows[a:b] + length - 1, len(data))
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                removed.append(sizes[-1] - len(data))
                runs.append(spans)
                kept.append(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    row = texts.schema["row"].dataType.simpleString()
    kept = with_spans(texts, spans).mapInArrow(without_spans, f"row {row}, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
