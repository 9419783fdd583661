"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both cut the same bytes, so each token has an end, and where a token of either
side ends at the same byte, a group of tokens ends.  To find the groups, the
two sorted lists of ends are merged.  Binary searches on the merge's diagonals
cut it into pieces of equal work, whatever the lengths of the texts; each
piece finds its shared ends by itself, and a group that goes on in the next
piece is put together by counting the shared ends before it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrlens.llm.arrays import row_blocks, text_bytes
from arrlens.llm.window_runs import stored

BLOCK_BYTES = 1 << 18
PIECE_STEPS = 1 << 14
ID_BITS = 20
LINKED = "doc long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"

#: How byte-level tokenizers of this kind cut a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Here both kinds of tokenizer start a new token, so that a long text can be encoded by parts.
SAFE_SPACE = re.compile(r"(?<=\w) (?=\w)")


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]):
        if len(tokens) >= 1 << ID_BITS:
            raise ValueError(f"a vocabulary has {len(tokens)} tokens, more than {1 << ID_BITS}")
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.splits_at_spaces = not any(re.search(rb"\w ", t) for t in tokens)


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer, given as the text of its JSON file.  Encodes a space and the text; no token is special."""

    def __init__(self, definition: str):
        from tiktoken import Encoding

        model = json.loads(definition)["model"]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in name): i for name, i in model["vocab"].items()}
        merged = [ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary don't follow the order of its merges")
        self.encoding = Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.vocabulary = Vocabulary(tokens)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A sentence-piece tokenizer, given as the bytes of its model file.  It puts a space before the text itself."""

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=definition)
        count = self.model.get_piece_size()
        tokens = [self.model.id_to_piece(i) for i in range(count)]
        self.vocabulary = Vocabulary(
            [bytes([int(t[3:5], 16)]) if self.model.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(tokens)]
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def diagonal_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of each side lie before every ``steps``-th step of their merge, first and last step included.

    One binary search for each diagonal, all at once.  A shared end is never parted.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            break
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[diagonals[open_] - middle - 1]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    other = diagonals - low
    inner = np.flatnonzero((low > 0) & (other < len(b)))
    other[inner] += a[low[inner] - 1] == b[other[inner]]
    return low, other


def group_numbers(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from 0, by the sorted ends of both sides' tokens."""
    groups_a, groups_b, before = np.empty(len(a), np.int64), np.empty(len(b), np.int64), 0
    cuts_a, cuts_b = diagonal_cuts(a, b, steps)
    for i, j, k, m in zip(cuts_a[:-1], cuts_a[1:], cuts_b[:-1], cuts_b[1:], strict=True):
        ends_a, ends_b = a[i:j], b[k:m]
        # Each end of one side lies in the token of the other that ends next: together they overlap.
        over = np.searchsorted(ends_b, ends_a)
        shared = ends_a[(over < len(ends_b)) & (ends_b[np.minimum(over, len(ends_b) - 1)] == ends_a)] if len(ends_b) else ends_b
        groups_a[i:j] = before + np.searchsorted(shared, ends_a)
        groups_b[k:m] = before + np.searchsorted(shared, ends_b)
        before += len(shared)
    return groups_a, groups_b


def _links(groups_a: np.ndarray, ids_a: np.ndarray, groups_b: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of ids that share a group: the group, the pair and how often."""
    a, times_a = np.unique(groups_a << ID_BITS | ids_a, return_counts=True)
    b, times_b = np.unique(groups_b << ID_BITS | ids_b, return_counts=True)
    first = np.searchsorted(b, a >> ID_BITS << ID_BITS)
    partners = np.searchsorted(b, ((a >> ID_BITS) + 1) << ID_BITS) - first
    at_a = np.repeat(np.arange(len(a)), partners)
    at_b = np.arange(len(at_a)) + np.repeat(first - np.cumsum(partners) + partners, partners)
    low = (1 << ID_BITS) - 1
    return a[at_a] >> ID_BITS, (a[at_a] & low) << ID_BITS | (b[at_b] & low), times_a[at_a] * times_b[at_b]


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, np.int64)
    return pairs[first], np.add.reduceat(times[order], first) if len(first) else times


@dataclass
class Aligned:
    """What is known of one text so far; its parts are added in order."""

    whole: bool = True
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    digest: hashlib._Hash = field(default_factory=hashlib.sha256)
    pairs: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)

    def row(self) -> tuple:
        if not self.whole or not self.counts[0]:
            return 0, 0, 0, 0, "", [], []
        pairs, times = (self.pairs[0], self.times[0]) if len(self.pairs) == 1 else _summed(np.concatenate(self.pairs), np.concatenate(self.times))
        return *self.counts.tolist(), self.digest.hexdigest(), pairs, times


class Aligner:
    def __init__(self, a: ByteLevelTokenizer, b: PieceTokenizer):
        self.sides = a, b
        self.parts_allowed = a.vocabulary.splits_at_spaces and b.vocabulary.splits_at_spaces
        # Each token as it is written in a list of groups: within and at the end of a side.
        self.written = [f"{i}{end}" for side, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(len(side.vocabulary.tokens))]

    def parts(self, text: str, most: int) -> list[str]:
        """A long text in parts of about ``most`` characters that are encoded as they are within it, each without the space before it."""
        cuts = [0]
        while self.parts_allowed and len(text) - cuts[-1] > most:
            space = SAFE_SPACE.search(text, cuts[-1] + most)
            if not space:
                break
            cuts.append(space.end())
        return [text[i : j - 1] for i, j in zip(cuts, [*cuts[1:], len(text) + 1], strict=True)]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Both sides' tokens of each text, or None where they don't give it back."""
        found = []
        for text, *ids in zip(texts, *(side.encode(texts) for side in self.sides), strict=True):
            data = b" " + text.encode()
            same = all(b"".join(map(side.vocabulary.tokens.__getitem__, i)) == data for side, i in zip(self.sides, ids, strict=True))
            found.append(tuple(ids) if same else None)
        return found

    def add(self, texts: list[str], to: list[Aligned]) -> None:
        """Align texts, each with something in it, and add each to its own entry of ``to``."""
        encoded = self.encode(texts)
        for entry, found in zip(to, encoded, strict=True):
            entry.whole &= found is not None
        ids = [[f[side] if f else [] for f in encoded] for side in (0, 1)]
        flat = [np.fromiter(chain.from_iterable(found), np.int64) for found in ids]
        groups = group_numbers(*(np.cumsum(side.vocabulary.lengths[f]) for side, f in zip(self.sides, flat, strict=True)))
        sizes = [np.array([len(f) for f in found]) for found in ids]
        # Every text's last tokens end together, so no group has two texts.
        last = np.concatenate([[0], groups[0] + 1])[np.cumsum(sizes[0])]
        first = np.concatenate([[0], last[:-1]])

        where, pairs, times = _links(groups[0], flat[0], groups[1], flat[1])
        bounds = np.searchsorted(where, np.append(first, last[-1]))
        written = self._written(groups, flat)
        ends = np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])])
        for i, entry in enumerate(to):
            if not len(ids[0][i]):
                continue
            found, often = _summed(pairs[bounds[i] : bounds[i + 1]], times[bounds[i] : bounds[i + 1]])
            if entry.counts[0]:
                entry.digest.update(b";")
            entry.digest.update("".join(written[ends[i] : ends[i + 1]])[:-1].encode())
            entry.counts += [sizes[0][i], sizes[1][i], last[i] - first[i], often.sum()]
            entry.pairs.append(found)
            entry.times.append(often)

    def _written(self, groups: tuple[np.ndarray, np.ndarray], ids: list[np.ndarray]) -> list[str]:
        """The tokens of all groups in order, each followed by its separator: ``a1,a2|b1;a3|b2;``."""
        out, before = np.empty(len(ids[0]) + len(ids[1]), np.int64), 0
        for side, own in enumerate(ids):
            count = len(self.sides[side].vocabulary.tokens)
            place = np.arange(len(own)) + np.searchsorted(groups[1 - side], groups[side], side="right" if side else "left")
            closes = np.append(groups[side][1:] != groups[side][:-1], True)[: len(own)]
            out[place] = before + own + closes * count
            before += 2 * count
        return list(map(self.written.__getitem__, out.tolist()))


def linked_tokens(texts: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """The groups of every text (``doc``, ``text``), and its linked pairs of ids with how often each occurs in it."""
    files = texts.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevelTokenizer(files.value[0]), PieceTokenizer(files.value[1]))
        for batch in batches:
            _, bounds = text_bytes(batch.column(1))
            for a, b in row_blocks(bounds, BLOCK_BYTES):
                found = [Aligned() for _ in range(a, b)]
                texts = batch.column(1)[a:b].to_pylist()
                if b - a > 1:
                    some = [i for i, t in enumerate(texts) if t]
                    aligner.add([texts[i] for i in some], [found[i] for i in some])
                elif texts[0]:
                    for part in aligner.parts(texts[0], BLOCK_BYTES):
                        aligner.add([part], found)
                columns = list(zip(*(f.row() for f in found), strict=True))
                types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                    ["doc", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    return texts.select("doc", "text").mapInArrow(align, LINKED)


def align_tokenizers(
    documents: DataFrame,
    byte_level_file: str | None = None,
    piece_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_broadcast: int = 2_000_000,
) -> DataFrame:
    """How two tokenizers cut each document, and how well their tokens correspond over all documents.

    A byte-level tokenizer (JSON file) encodes a space and the text, a
    sentence-piece one (model file) the text, to which it adds the space.  The
    files default to those in the folder ``TOKENIZER_DIR``.  Where both sides'
    tokens end at the same byte, a group ends; each token of one side is linked
    to each of the other in its group.  A pair of ids counts once for every
    document that has it linked.

    Returns the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair has the highest count of all pairs with the
    same first id), ``count_sum`` (of the counts of all links) and
    ``groups_sha256``, the hash of all groups as ``a1,a2|b1;a3|b2``.  A text that is null,
    empty or not given back exactly by both tokenizers has no tokens: zeros
    and an empty hash.  Each row is a document of its own, whatever its id.
    Other columns are ignored.

    Up to ``most_broadcast`` different pairs travel to every task; more are joined.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    texts = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    linked = stored(linked_tokens(texts, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()), "linked-tokens")

    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = stored(counts, "linked-pairs").withColumn("a", F.shiftright("pair", ID_BITS))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    rated = counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    if counts.count() <= most_broadcast:
        rated = F.broadcast(rated)
    links = linked.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times")))).join(rated, "pair")
    sums = links.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    nothing = F.lit(0).cast("long")
    return linked.join(sums, "row", "left").select(
        F.col("doc").alias(id_column),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", nothing).alias("n_best"),
        F.coalesce("count_sum", nothing).alias("count_sum"),
        "groups_sha256",
    )
