"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes from both ends and gives every byte a
probability for each language; a document's probabilities are their mean.  It
is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.llm.arrays import row_blocks, text_bytes
from arrlens.llm.samples import sample_rows

UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Bytes that the network reads before its memory starts anew.
STRETCH = 128
BLOCK_BYTES = 1 << 18
TRAINING_BYTES = 96


def gate(x: np.ndarray) -> np.ndarray:
    """A straight-line sigmoid, from 0 at -2 to 1 at 2."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


@dataclass
class Reader:
    """One direction: what each byte and the last state add to the update, reset and new-state gates.

    Texts lie side by side in the last axis, so that each operation runs over all of them.
    """

    inputs: np.ndarray
    states: np.ndarray

    def read(self, columns: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after every step over (steps, texts) of bytes; the inner values too if asked."""
        hidden = self.states.shape[1]
        state = np.zeros((hidden, columns.shape[1]), dtype=np.float32)
        out, inner = np.empty((len(columns), hidden, columns.shape[1]), dtype=np.float32), []
        for t, column in enumerate(columns):
            given = np.take(self.inputs, column, axis=1)
            past = self.states @ state
            given[: 2 * hidden] += past[: 2 * hidden]
            gates = gate(given[: 2 * hidden])
            update, reset = gates[:hidden], gates[hidden:]
            new = given[2 * hidden :]
            new += reset * past[2 * hidden :]
            np.tanh(new, out=new)
            if keep:
                inner.append((state, update, reset, new, past[2 * hidden :]))
            np.subtract(state, new, out=out[t])
            out[t] *= update
            out[t] += new
            state = out[t]
        return out, inner

    def slopes(self, columns: np.ndarray, inner: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the weights, given those of the states, going back through time."""
        inputs, states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        back = np.zeros_like(above[0])
        for t in range(len(columns) - 1, -1, -1):
            state, update, reset, new, past = inner[t]
            back = back + above[t]
            to_new = back * (1 - update) * (1 - new * new)
            to_update = back * (state - new) * 0.25 * ((update > 0) & (update < 1))
            to_reset = to_new * past * 0.25 * ((reset > 0) & (reset < 1))
            np.add.at(inputs.T, columns[t], np.concatenate([to_update, to_reset, to_new]).T)
            to_past = np.concatenate([to_update, to_reset, to_new * reset])
            states += to_past @ state.T
            back = back * update + self.states.T @ to_past
        return inputs, states


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Reader
    backward: Reader
    outputs: np.ndarray
    bias: np.ndarray

    def position_odds(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language at every step of every text, from the states of both readers."""
        odds = self.outputs.T @ states + self.bias[:, None]
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds

    def states(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        return np.concatenate([ahead, behind[::-1]], axis=1)

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean probability of each language over every text's bytes."""
        sizes = np.diff(bounds)
        pieces = -(-sizes // STRETCH)
        row = np.repeat(np.arange(len(sizes)), pieces)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = bounds[row] + number * STRETCH
        lengths = np.minimum(bounds[row + 1] - starts, STRETCH)
        total = np.zeros((len(sizes), len(self.languages)))
        if not len(row):
            return total
        # Texts are padded with byte 0, whose probabilities are left out.
        steps = np.arange(STRETCH)[:, None]
        inside = steps < lengths
        columns = np.where(inside, data[np.minimum(starts + steps, len(data) - 1)], 0)
        odds = self.position_odds(self.states(self.forward.read(columns)[0], self.backward.read(columns[::-1])[0]))
        odds *= inside[:, None, :]
        np.add.at(total, row, odds.sum(axis=0).T)
        return total / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], languages: list[str], hidden: int = 8, rounds: int = 200, batch: int = 128, rate: float = 0.02) -> LanguageModel:
    """Fit the network to texts of known language, with Adam; the same input gives the same model."""
    rng = np.random.default_rng(0)
    names = sorted(set(languages))
    wanted = np.array([names.index(x) for x in languages])
    data = np.zeros((len(texts), TRAINING_BYTES), dtype=np.uint8)
    for i, text in enumerate(texts):
        data[i, : len(text)] = np.frombuffer(text[:TRAINING_BYTES], np.uint8)

    def normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    model = LanguageModel(
        names,
        Reader(normal(3 * hidden, 256), normal(3 * hidden, hidden)),
        Reader(normal(3 * hidden, 256), normal(3 * hidden, hidden)),
        normal(2 * hidden, len(names)),
        np.zeros(len(names), dtype=np.float32),
    )
    weights = [model.forward.inputs, model.forward.states, model.backward.inputs, model.backward.states, model.outputs, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    groups = [np.flatnonzero(wanted == i) for i in range(len(names))]
    for step in range(1, rounds + 1):
        # Every language is met equally often, however many texts it has.
        rows = np.concatenate([rng.choice(g, -(-batch // len(groups))) for g in groups])
        columns = data[rows].T
        ahead, inner_ahead = model.forward.read(columns, keep=True)
        behind, inner_behind = model.backward.read(columns[::-1], keep=True)
        states = model.states(ahead, behind)
        odds = model.position_odds(states)
        odds[:, wanted[rows], np.arange(len(rows))] -= 1
        odds *= (columns > 0)[:, None, :] / np.float32(max(1, (columns > 0).sum()))
        above = model.outputs @ odds
        slopes = [
            *model.forward.slopes(columns, inner_ahead, above[:, :hidden]),
            *model.backward.slopes(columns[::-1], inner_behind, above[::-1, hidden:]),
            np.einsum("thn,tcn->hc", states, odds),
            odds.sum(axis=(0, 2)),
        ]
        for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            w -= rate * (1 - step / (rounds + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def fit_language_model(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", sample: int = 4000
) -> LanguageModel | None:
    """Train on about ``sample`` labelled documents, a short piece from a random place of each."""
    rows = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64(id_column), F.greatest(F.char_length(text_column) - TRAINING_BYTES, F.lit(0)) + 1).cast("int") + 1
    piece = F.substring(text_column, place, F.lit(TRAINING_BYTES))
    found = sample_rows(rows, sample, id_column).select(piece, F.col(language_column)).collect()
    found = sorted((r[0].encode(), r[1]) for r in found)
    return train([t for t, _ in found], [x for _, x in found]) if found else None


def identify_language(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The likeliest language of every text, read whole.

    Returns the id, ``lang_pred`` and ``score``, the language's mean
    probability over all bytes.  A null text, or one without any letter, is
    ``und`` with score 0, as is everything if no labelled text was found to
    train on.  Rows are judged one by one; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            names, scores = [], []
            for a, b in row_blocks(bounds, BLOCK_BYTES):
                texts = batch.column(1)[a:b].to_pylist()
                odds = model.probabilities(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) if model else np.zeros((b - a, 1))
                best = odds.argmax(axis=1)
                known = [model is not None and t is not None and LETTER.search(t) is not None for t in texts]
                names += [model.languages[i] if k else UNDETERMINED for i, k in zip(best, known, strict=True)]
                scores += [min(1.0, float(o[i])) if k else 0.0 for o, i, k in zip(odds, best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc", "lang_pred", "score"]
            )

    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    return texts.mapInArrow(predict, "doc long, lang_pred string, score double").withColumnRenamed("doc", id_column)
