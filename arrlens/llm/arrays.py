"""Whole-batch array helpers for text columns: bytes, words, hashes and minimisers.

Everything here works on one Arrow batch inside a task; nothing keeps state
between batches except two small tables of powers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them are as good as random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = max(1 << 20, 1 << int(n + 1).bit_length())
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            row = np.full(size, factor & _MASK, dtype=np.uint64)
            row[0] = 1
            _powers[name] = np.multiply.accumulate(row)
    return _powers["up"], _powers["down"]


class SequenceHash:
    """Hashes of any slice of one sequence of 64-bit values, equal for equal slices."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values))
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Of every slice of this length."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_blocks(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold about ``most`` bytes together; a longer row stands alone."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        yield first, last
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in the bytes, and the bounds of each row's words."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[data], out=solid[1:-1])
    begins = solid[1:-1] & ~solid[:-2]
    stops = solid[1:-1] & ~solid[2:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = solid[1:-1][inner]
    stops[inner - 1] = solid[1:-1][inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[: len(keys) - (width - span)], keys[width - span :]) if span < width else keys


def window_runs(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of consecutive windows that share a minimiser.

    A window is ``window`` consecutive values of one row; its minimiser is the
    slice of ``gram`` values with the least hash in it, the first of several.
    Windows with equal content have their minimiser at the same place, so they
    can only be found in runs with equal minimisers.  Each run has its row,
    its first window and their number, where the minimiser starts (both from
    the row's start), and the hashes of the minimiser and of all values in the run.
    """
    lengths = np.diff(bounds)
    if not len(values) or lengths.max(initial=0) < window:
        none = np.zeros(0, np.int64)
        return {k: none for k in ("row", "first", "windows", "anchor", "gram", "run")}
    hashes = SequenceHash(values)
    low = np.uint64((1 << max(1, len(values).bit_length())) - 1)
    keys = hashes.of_length(gram)
    keys &= ~low
    keys |= np.arange(len(keys), dtype=np.uint64)
    anchors = (sliding_min(keys, window - gram + 1) & low).astype(np.int64)
    # Windows that end in the next row are none; each row's last window closes a run.
    inside = np.ones(len(anchors) + 1, dtype=np.int8)
    cut = np.zeros(len(anchors) + 2, dtype=np.int64)
    np.add.at(cut, np.minimum(np.maximum(bounds[1:] - window + 1, bounds[:-1]), len(anchors)), 1)
    np.add.at(cut, np.minimum(bounds[1:], len(anchors)), -1)
    inside = np.cumsum(cut)[: len(anchors)] == 0
    new = inside.copy()
    new[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    over = inside.copy()
    over[:-1] &= new[1:] | ~inside[1:]
    last = np.flatnonzero(over)
    row = np.searchsorted(bounds, first, side="right") - 1
    anchor = anchors[first]
    return {
        "row": row,
        "first": first - bounds[row],
        "windows": last - first + 1,
        "anchor": anchor - bounds[row],
        "gram": hashes.of(anchor, anchor + gram).view(np.int64),
        "run": hashes.of(first, last + window).view(np.int64),
    }


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open ranges."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, np.minimum(starts, size), 1)
    np.add.at(steps, np.minimum(ends, size), -1)
    return np.cumsum(steps[:-1]) > 0
