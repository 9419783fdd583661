"""Context-triggered piecewise hashing: fingerprints that stay alike when texts are edited.

A hash rolls over a text's bytes and ends a chunk wherever it falls below a
limit, so an edit moves only the boundaries beside it.  Each chunk is hashed to
two characters; chunks that repeat an earlier one add nothing.  The limit
halves from one block size to the next.  A fingerprint names the least block
size that gives at most 64 chunks, and has them at that size and the next two.
Two fingerprints are compared by edit distance at the least size both have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from arrlens.llm.arrays import BYTE_VALUES, SequenceHash, mix

ROLL = 8
MOST_CHUNKS = 64
BLOCK_SIZES = 3
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def _chunks(hashes: SequenceHash, rolled: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the chunks at one block size, each different chunk where it comes first."""
    ends = np.flatnonzero(rolled < (1 << max(0, 64 - size)) - 1) + ROLL
    bounds = np.unique(np.concatenate([[0], ends, [len(hashes.sums) - 1]]))
    chunks = (hashes.of(bounds[:-1], bounds[1:]) >> np.uint64(52)).astype(np.int64)
    return chunks[np.sort(np.unique(chunks, return_index=True)[1])]


def fingerprint(text: str | None) -> str:
    """``size:chunks:chunks:chunks`` of a text's UTF-8 bytes; a null text counts as empty."""
    data = (text or "").encode()
    if not data:
        return "0" + ":" * BLOCK_SIZES
    rolled = np.ndarray((max(0, len(data) - ROLL + 1),), "<u8", data.ljust(ROLL), strides=(1,))
    rolled = mix(rolled.astype(np.uint64))
    hashes = SequenceHash(BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)])
    size = max(0, (len(data) // MOST_CHUNKS).bit_length() - 1)
    while len(chunks := _chunks(hashes, rolled, size)) > MOST_CHUNKS:
        size += 1
    parts = [chunks, *(_chunks(hashes, rolled, size + i) for i in range(1, BLOCK_SIZES))]
    letters = (np.stack([LETTERS[c >> 6], LETTERS[c & 63]], axis=1).tobytes().decode() for c in parts)
    return ":".join([str(size), *letters])


def edit_distance(a: list[str], b: list[str]) -> int:
    """Levenshtein distance, one column of the table at a time as the bits of a number."""
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    for y in b:
        equal = places.get(y, 0)
        flat = (((equal & up) + up) ^ up) | equal | down
        rises, falls = down | (full & ~(flat | up)), up & flat
        distance += bool(rises & last) - bool(falls & last)
        rises, falls = rises << 1 | 1, falls << 1
        up, down = (falls | ~((equal | down) | rises)) & full, rises & (equal | down) & full
    return distance


def likeness(a: str, b: str) -> float:
    """From 0 for unlike to 1 for equal fingerprints; 0 if they have no block size in common."""
    if a == b:
        return 1.0
    (size_a, *parts_a), (size_b, *parts_b) = a.split(":"), b.split(":")
    shift = int(size_a) - int(size_b)
    if abs(shift) >= BLOCK_SIZES:
        return 0.0
    x, y = parts_a[max(0, -shift)], parts_b[max(0, shift)]
    x, y = ([p[i : i + 2] for i in range(0, len(p), 2)] for p in (x, y))
    return 1 - edit_distance(x, y) / max(len(x), len(y), 1) if x and y else 0.0


def fingerprint_of(text: Column | str) -> Column:
    """The fingerprint of each text; equal texts have equal fingerprints."""

    @F.arrow_udf("string")
    def marks(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py()) for t in texts], pa.string())

    return marks(text)


def likeness_of(a: Column | str, b: Column | str) -> Column:
    """How alike the texts behind two fingerprints are, from 0 to 1."""

    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([likeness(x, y) for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())

    return compared(a, b)
