"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own make-up, that of the lines beside
it, and the label of its neighbours.  The forward-backward algorithm gives each
line's probability of being good; their mean, weighted by length, is turned
into the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.llm.arrays import BYTE_VALUES, SequenceHash, find_words, row_blocks, text_bytes
from arrlens.llm.samples import sample_rows

_BYTES = np.arange(256)
CLASSES = {
    "letters": (_BYTES > 127) | np.array([chr(b).isalpha() and b < 128 for b in _BYTES]),
    "digits": (_BYTES >= 48) & (_BYTES < 58),
    "capitals": (_BYTES >= 65) & (_BYTES < 91),
    "stops": np.isin(_BYTES, list(b".,;:!?'\"()-")),
    "spaces": np.isin(_BYTES, list(b" \t\r\n\x0b\x0c")),
}
BLOCK_BYTES = 1 << 19


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line and the lines beside it, bounds of each text's lines, and the lines' lengths.

    A text without bytes has one empty line.
    """
    breaks = np.flatnonzero(data == 10) + 1
    breaks = breaks[~np.isin(breaks, bounds)]
    starts = np.sort(np.concatenate([bounds[:-1], breaks]))
    lines = np.arange(len(bounds)) + np.searchsorted(breaks, bounds)
    ends = np.append(starts[1:], len(data))
    size = (ends - starts).astype(float)
    share = {}
    for name, members in CLASSES.items():
        total = np.concatenate([[0], np.cumsum(members[data])])
        share[name] = (total[ends] - total[starts]) / np.maximum(size, 1)
    firsts, lasts, _ = find_words(data, bounds)
    at = np.searchsorted(firsts, np.append(starts, len(data)))
    words = np.diff(at).astype(float)
    hashes = SequenceHash(BYTE_VALUES[data])
    said = hashes.of(firsts, lasts)
    again = np.concatenate([[0], [0] * (len(said) > 0), np.cumsum(said[1:] == said[:-1])])
    short = np.concatenate([[0], np.cumsum(lasts - firsts <= 3)])
    odd = np.concatenate([[0], np.cumsum(~CLASSES["letters"][data[lasts - 1]] & ~CLASSES["stops"][data[lasts - 1]])])
    hashes = hashes.of(starts, ends)
    row = np.repeat(np.arange(len(lines) - 1), np.diff(lines))
    order = np.lexsort((hashes, row))
    same = np.zeros(len(starts) + 1, dtype=bool)
    same[1:-1] = (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1])
    repeated = np.zeros(len(starts))
    repeated[order] = same[1:] | same[:-1]
    many = np.maximum(words, 1)
    own = np.stack(
        [
            np.log1p(size), *share.values(), 1 - share["letters"] - share["digits"] - share["stops"] - share["spaces"],
            np.log1p(words), size / many / 10, np.diff(short[at]) / many, np.diff(odd[at]) / many, np.diff(again[at]) / many, repeated,
        ],
        axis=1,
    )
    before, after = np.zeros((len(own), own.shape[1] + 1)), np.zeros((len(own), own.shape[1] + 1))
    inner = row[1:] == row[:-1]
    before[1:][inner, :-1], after[:-1][inner, :-1] = own[:-1][inner], own[1:][inner]
    before[1:][inner, -1] = after[:-1][inner, -1] = 1
    return np.concatenate([own, before, after], axis=1), lines, size


def marginals(odds: np.ndarray, lines: np.ndarray, bonds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each line is good, of each pair of neighbouring labels in all, and each text's log-partition.

    ``odds`` are the weights of the label good, ``bonds`` those of neighbouring
    labels.  Texts advance together, the longest first.
    """
    counts = np.diff(lines)
    order = np.argsort(-counts, kind="stable")
    firsts, counts = lines[:-1][order], counts[order]
    shift = np.exp(bonds - bonds.max())
    unary = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], axis=1)
    forward, backward = np.empty_like(unary), np.empty_like(unary)
    scale = np.empty(len(odds))
    steps = int(counts[0]) if len(counts) else 0
    active = [int(np.searchsorted(-counts, -t, side="left")) for t in range(steps)]
    for t, n in enumerate(active):
        at = firsts[:n] + t
        state = unary[at] * (forward[at - 1] @ shift if t else 1.0)
        scale[at] = state.sum(axis=1)
        forward[at] = state / scale[at][:, None]
    pairs = np.zeros((2, 2))
    backward[lines[1:] - 1] = 1
    for t in range(steps - 1, 0, -1):
        at = firsts[: active[t]] + t
        ahead = unary[at] * backward[at] / scale[at][:, None]
        pairs += forward[at - 1].T @ ahead * shift
        backward[at - 1] = ahead @ shift.T
    good = forward[:, 1] * backward[:, 1]
    log_scale = np.log(scale) + np.logaddexp(0, odds)
    total = np.add.reduceat(log_scale, lines[:-1]) + bonds.max() * (np.diff(lines) - 1) if len(odds) else np.zeros(0)
    return np.clip(good, 0, 1), pairs, total


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bonds: np.ndarray
    slope: float = 1.0
    start: float = 0.0

    def line_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -8, 8) @ self.weights[:-1] + self.weights[-1]

    def raw(self, features: np.ndarray, lines: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Log-odds of the mean probability of a text's lines, weighted by length."""
        good, _, _ = marginals(self.line_odds(features), lines, self.bonds)
        weight = size + 1
        share = np.add.reduceat(good * weight, lines[:-1]) / np.add.reduceat(weight, lines[:-1])
        return np.log((share + 1e-4) / (1 - share + 1e-4))

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.raw(*line_features(data, bounds)) + self.start)))


def train(texts: list[str], labels: list[int], rounds: int = 200, rate: float = 0.05, decay: float = 1e-3) -> QualityModel:
    """Fit the field to documents whose lines all have the document's label, then the score to the labels."""
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    parts = [line_features(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) for a, b in row_blocks(bounds, BLOCK_BYTES)]
    features, size = (np.concatenate([p[i] for p in parts]) for i in (0, 2))
    lines = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
    wanted = np.array(labels, dtype=float)
    label = np.repeat(wanted, np.diff(lines))
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-6, np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    scaled = np.append(np.clip((features - model.mean) / model.spread, -8, 8), np.ones((len(features), 1)), axis=1)
    # Each text counts once, and both labels alike, however many lines or texts there are.
    share = np.where(wanted == 1, 0.5 / max(1, wanted.sum()), 0.5 / max(1, (1 - wanted).sum()))
    each = np.repeat(share / np.diff(lines), np.diff(lines))
    neighbours = np.maximum(np.diff(lines) - 1, 0)
    kept = np.diag([((1 - wanted) * neighbours).sum(), (wanted * neighbours).sum()]) / max(1, neighbours.sum())
    values = [model.weights, model.bonds]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, rounds + 1):
        good, pairs, _ = marginals(scaled @ model.weights, lines, model.bonds)
        slopes = [scaled.T @ ((good - label) * each) + decay * model.weights, pairs / max(1, neighbours.sum()) - kept + decay * model.bonds]
        for v, slope, mean, square in zip(values, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            v -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    raw = model.raw(features, lines, size)
    for _ in range(2000):
        off = 1 / (1 + np.exp(-(model.slope * raw + model.start))) - wanted
        model.slope -= 0.05 * float((off * raw).mean())
        model.start -= 0.2 * float(off.mean())
    return model


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample: int = 6000,
    longest: int = 50_000,
) -> QualityModel | None:
    """Train on about ``sample`` labelled documents of at most ``longest`` characters."""
    wanted = sample_rows(labels.where(F.col(label_column).isNotNull()).select(id_column, label_column), sample, id_column)
    rows = documents.select(id_column, text_column).where(F.char_length(text_column) <= longest).join(F.broadcast(wanted), id_column)
    found = sorted((r[0], r[1]) for r in rows.select(text_column, label_column).collect())
    return train([t for t, _ in found], [y for _, y in found]) if found else None


def score_quality(
    documents: DataFrame, model: QualityModel | None, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How likely each text, read whole, is of good quality.

    Returns the id, ``score`` and ``predicted`` (1 from ``threshold`` on).  A
    null or empty text is one empty line and scored as such; without anything
    to train on every score is 0.5.  Rows are judged one by one; other columns
    are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            scores = np.full(batch.num_rows, 0.5)
            for a, b in row_blocks(bounds, BLOCK_BYTES) if model else ():
                scores[a:b] = model.scores(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc", "score"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    scored = texts.mapInArrow(predict, "doc long, score double")
    return scored.select(F.col("doc").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
