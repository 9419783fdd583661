"""SimHash near-duplicates found with a table of distances to reference fingerprints.

A fingerprint's Hamming distances to fixed reference fingerprints (pivots) are
its coordinates.  By the triangle inequality two fingerprints within ``d`` bits
differ by at most ``d`` in every coordinate, so most pairs are discarded by
looking at small numbers, and only survivors are compared bit by bit.

To keep all pairs from meeting, fingerprints are first dealt into blocks: of
``d + 2`` slices of the bits, two fingerprints within ``d`` bits have at least
two slices in common, so every such pair meets in the block of some two slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arrlens.llm.arrays import mix
from arrlens.llm.components import component_ids
from arrlens.llm.window_runs import NO_ID, keyed_texts, stored

SEED = 42
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Shingles hashed and rows compared at once.
AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, A to Z in lower case: bits set in over half the hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle - 1 :].tolist() or [len(joined)]
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(ends), AT_ONCE):
        part = ends[i : i + AT_ONCE]
        hashes = np.fromiter(
            (xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i : i + AT_ONCE], part, strict=False)), "<u8", len(part)
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc", "fingerprint"])

    return keyed_texts(documents, id_column, text_column).mapInArrow(hashed, "doc long, fingerprint long")


def close_pairs(block: np.ndarray, marks: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of fingerprints within ``distance`` bits of each other in the same block.

    Rows must be sorted by block and first coordinate, so that each row need
    only look ahead while that coordinate is near.
    """
    table = np.bitwise_count(marks[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, right = [], []
    ahead, rows = 1, np.arange(len(marks) - 1)
    while len(rows):
        near = (block[rows] == block[rows + ahead]) & (table[rows + ahead, 0] - table[rows, 0] <= distance)
        rows = rows[near]
        survive = rows
        for pivot in range(1, len(PIVOTS)):
            survive = survive[np.abs(table[survive, pivot] - table[survive + ahead, pivot]) <= distance]
        survive = survive[np.bitwise_count(marks[survive] ^ marks[survive + ahead]) <= distance]
        left.append(survive)
        right.append(survive + ahead)
        ahead += 1
        rows = rows[rows + ahead < len(marks)]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints that join all that are within the distance."""
    cuts = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    slices = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [np.array([a | b], np.uint64).view(np.int64)[0].item() for a, b in combinations(slices, 2)]
    blocks = distinct.select(
        "fingerprint",
        F.explode(F.array(*(F.struct(F.lit(i).alias("number"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))).alias("block"),
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(PIVOTS.view(np.int64)[0].item()))).alias("coordinate"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def linked(part: np.ndarray) -> pa.RecordBatch:
            new = np.ones(len(part), dtype=bool)
            new[1:] = (part[1:, :2] != part[:-1, :2]).any(axis=1)
            marks = part[:, 2].copy().view(np.uint64)
            a, b = close_pairs(np.cumsum(new), marks, distance)
            # One link from each row to the first row of its group says as much as all pairs.
            first = np.arange(len(part))
            while len(a):
                least = np.minimum(first[a], first[b])
                was = first.copy()
                np.minimum.at(first, a, least)
                np.minimum.at(first, b, least)
                first = first[first]
                if (first == was).all():
                    break
            moved = np.flatnonzero(first != np.arange(len(part)))
            return pa.RecordBatch.from_arrays([pa.array(part[moved, 2]), pa.array(part[first[moved], 2])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
            held.append(rows)
            if sum(map(len, held)) >= AT_ONCE:
                rows = np.concatenate(held)
                cut = int(np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1)).max(initial=-1)) + 1
                if cut:
                    yield linked(rows[:cut])
                held = [rows[cut:]]
        if held:
            yield linked(np.concatenate(held))

    return (
        blocks.select(F.col("block.number").cast("long").alias("number"), "block.bits", "fingerprint", "coordinate")
        .repartition("number", "bits")
        .sortWithinPartitions("number", "bits", "coordinate")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document with its SimHash and the smallest id that links of near fingerprints reach.

    Two documents are linked if their fingerprints differ in ``distance`` bits
    or fewer.  A text with fewer words than a shingle is one shingle; texts
    without words, null included, have fingerprint zero and are linked like any
    other.  Rows with equal texts share a group; rows repeated with their id
    are returned as often as they come.  A null id sorts first and makes its
    group's id null.  Other columns are ignored.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.
    """
    marked = stored(fingerprints(documents, shingle, id_column, text_column), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc").alias("least")), "distinct-fingerprints")
    reached = component_ids(_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(reached, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(ids, "component").select("fingerprint", "component_id")
    null_id = F.lit(NO_ID)
    return marked.join(named, "fingerprint").select(
        F.nullif("doc", null_id).alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.nullif("component_id", null_id).alias("component_id"),
    )
