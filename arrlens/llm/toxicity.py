"""Toxicity by multiple-instance learning: documents have labels, sentences get scores.

A document is toxic if any of its sentences is, so sentence probabilities are
joined by noisy-or.  Only the joint probability is compared with the label in
training; what remains are scores that point at the offending sentences.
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

#: Lower case for A to Z; everything in ASCII but letters and digits parts words.
FOLDED = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)
FOLDED[65:91] += 32
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
STEM = 4
BLOCK_BYTES = 1 << 18


@dataclass
class Sentences:
    """The sentences of some texts: where they start, whose they are, and the features of each."""

    starts: np.ndarray
    row: np.ndarray
    feature: np.ndarray
    sentence: np.ndarray


def split_sentences(data: np.ndarray, bounds: np.ndarray) -> Sentences:
    folded = FOLDED[data]
    starts, ends, words = find_words(folded, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
    number = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (number[1:] != number[:-1]) | (row[1:] != row[:-1])
    hashes = SequenceHash(BYTE_VALUES[folded])
    own = hashes.of(starts, ends)
    # A word counts as itself and by its first letters, which its other forms share.
    stems = hashes.of(starts, np.minimum(starts + STEM, ends)) ^ np.uint64(1)
    sentence = np.cumsum(new) - 1
    # A word said over and over counts once.
    fresh = new.copy()
    fresh[1:] |= own[1:] != own[:-1]
    return Sentences(starts[new], row[new], np.concatenate([own[fresh], stems[fresh]]), np.tile(sentence[fresh], 2))


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.features, found.feature), len(self.features) - 1)
        known = self.features[place] == found.feature
        odds = np.bincount(found.sentence[known], self.weights[place[known]], len(found.starts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def noisy_or(scores: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    return -np.expm1(np.bincount(row, np.log1p(-np.minimum(scores, 1 - 1e-12)), rows))


def train(
    texts: list[str], labels: list[int], seen: int = 8, telling: float = 3.0, rounds: int = 200, rate: float = 0.1, decay: float = 1e-5
) -> ToxicityModel:
    """Fit weights of features that ``seen`` texts have, and toxic ones ``telling`` times as often as others.

    The same input gives the same model.
    """
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    wanted = np.array(labels, dtype=float)

    def pieces() -> Iterator[tuple[int, Sentences]]:
        for a, b in row_blocks(bounds, BLOCK_BYTES):
            yield a, split_sentences(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])

    # The features of each text, once each, and whether the text is toxic.
    features, toxic = [np.zeros(0, np.uint64)], [np.zeros(0)]
    for first, found in pieces():
        row = found.row[found.sentence]
        order = np.lexsort((found.feature, row))
        feature, row = found.feature[order], row[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (feature[1:] != feature[:-1]) | (row[1:] != row[:-1])
        features.append(feature[new])
        toxic.append(wanted[first + row[new]])
    feature = np.concatenate(features)
    order = np.argsort(feature)
    features, starts, times = np.unique(feature[order], return_index=True, return_counts=True)
    toxic = np.add.reduceat(np.concatenate(toxic)[order], starts) if len(starts) else np.zeros(0)
    often = (toxic + 0.5) / (wanted.sum() + 1) / ((times - toxic + 0.5) / ((1 - wanted).sum() + 1))
    features = np.append(features[(times >= seen) & (often >= telling)], np.uint64(2**64 - 1))

    places, sentences, rows, count = [], [], [], 0
    for first, found in pieces():
        place = np.minimum(np.searchsorted(features, found.feature), len(features) - 1)
        known = features[place] == found.feature
        places.append(place[known])
        sentences.append(found.sentence[known] + count)
        rows.append(first + found.row)
        count += len(found.starts)
    place, sentence, row = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (places, sentences, rows))
    values = np.zeros(len(features) + 1)
    values[-1] = -6.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        odds = np.bincount(sentence, values[place], count) + values[-1]
        scores = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        joint = np.clip(noisy_or(scores, row, len(texts)), 1e-9, 1 - 1e-9)
        slope = np.where(wanted == 1, -(1 - joint) / joint, 1.0)[row] * scores / len(texts)
        slopes = np.append(np.bincount(place, slope[sentence], len(features)), slope.sum())
        slopes[:-1] += decay * values[:-1]
        mean += 0.1 * (slopes - mean)
        square += 0.01 * (slopes * slopes - square)
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(features, values[:-1], float(values[-1]))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample: int = 6000,
    longest: int = 50_000,
) -> ToxicityModel | None:
    """Train on about ``sample`` labelled documents of at most ``longest`` characters."""
    wanted = sample_rows(labels.where(F.col(label_column).isNotNull()).select(id_column, label_column), sample, id_column)
    rows = documents.select(id_column, text_column).where(F.char_length(text_column) <= longest).join(F.broadcast(wanted), id_column)
    found = sorted((r[0], r[1]) for r in rows.select(text_column, label_column).collect())
    return train([t for t, _ in found], [y for _, y in found]) if found else None


def score_toxicity(
    documents: DataFrame, model: ToxicityModel | None, threshold: float = 0.3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How likely each text, read whole, is toxic, and which of its sentences are.

    Returns the id, ``score``, ``predicted`` (1 from ``threshold`` on) and
    ``offending``, the sentences that reach the threshold by themselves.  Null
    or empty texts, and all texts if there was nothing to train on, have score
    0.  Rows are judged one by one; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            scores, offending = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for a, b in row_blocks(bounds, BLOCK_BYTES) if model else ():
                part = data[bounds[a] : bounds[b]]
                found = split_sentences(part, bounds[a : b + 1] - bounds[a])
                each = model.sentence_scores(found)
                scores[a:b] = noisy_or(each, found.row, b - a)
                ends = np.append(found.starts[1:], len(part))
                for i in np.flatnonzero(each >= threshold):
                    end = min(ends[i], bounds[a + found.row[i] + 1] - bounds[a])
                    offending[a + found.row[i]].append(part[found.starts[i] : end].tobytes().decode(errors="ignore").strip())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(offending, pa.list_(pa.string()))], ["doc", "score", "offending"]
            )

    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    scored = texts.mapInArrow(predict, "doc long, score double, offending array<string>")
    return scored.select(F.col("doc").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "offending")
