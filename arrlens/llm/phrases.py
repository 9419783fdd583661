"""Phrase mining: word sequences that occur together more often than their parts suggest.

Frequent phrases are found by sampling, then counting.  A sample of the
documents proposes phrases.  A pass over all documents counts their negative
border: every phrase that isn't proposed although all of its parts are.
Phrases of the border that turn out to be frequent are proposed too, and
further passes count what they add to it, until nothing new is frequent.  Then
the proposed phrases are counted by their text.

Nearly all of the border is rare and there is much of it, so it travels as
packed 32-bit marks, four bytes for each occurrence.  Proposals are a table of
bits of fixed size, whatever their number.  Two phrases may share a bit or a
mark: then more is counted than needed, never less, and every phrase that is
returned was counted by its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrlens.llm.arrays import BYTE_VALUES, SequenceHash, mix, row_blocks, text_bytes
from arrlens.llm.window_runs import stored

BLOCK_BYTES = 1 << 20  # phrases are counted together in blocks of this size before they are shuffled
PART_BYTES = 32 << 20  # marks are counted in parts that hold those of about so many bytes of text
LEAST_PARTS = 1024
NO_LANGUAGE = "und"
RANKING_PARTS = 64

PIECE_END = re.compile(rb"[.,;:!?\n\v\f\r]")
_BETWEEN, _WORD, _END = range(3)
#: What each byte is: between words, in a word or the end of a piece.
_KINDS = bytes(_BETWEEN if c in b" \t" else _END if c in b".,;:!?\n\v\f\r" else _WORD for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Proposals:
    """The marks of the proposed phrases, as bits."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def has(self, marks: np.ndarray) -> np.ndarray:
        places = marks & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)

    def joined_by(self, phrases: DataFrame) -> Proposals:
        """With the phrases of these marks."""
        place = F.col("mark").bitwiseAND(F.lit(len(self.bits) * 64 - 1))
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        found = phrases.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = self.bits.copy()
        bits[found["word"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
        return Proposals(bits)


def _words(data: np.ndarray, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in lower case, their starts, and whether the next word follows in the same piece."""
    text = data.tobytes()
    kinds = np.frombuffer(text.translate(_KINDS), np.uint8)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[cuts] = True
    solid = np.zeros(len(data) + 2, dtype=bool)
    inside = np.equal(kinds, _WORD, out=solid[1:-1])
    starts = np.flatnonzero(inside & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (~solid[2:] | edge[1:])) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = np.frombuffer(text.lower(), np.uint8)[inside]
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    piece = np.cumsum((kinds == _END) | edge[:-1], dtype=np.int32)[starts]
    return words, starts, np.append(piece[1:] == piece[:-1], False)[: len(starts)]


def _text_marks(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    return SequenceHash(BYTE_VALUES[data]).of(bounds[:-1], bounds[1:])


@dataclass
class Block:
    """The words of some texts, as numbers."""

    languages: np.ndarray  # of each word, a place in ``names``
    words: np.ndarray  # a place in ``spelled``
    followed: np.ndarray  # whether the next word is in the same piece
    names: pa.Array
    spelled: pa.Array


def _blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    data, bounds = text_bytes(batch.column(1))
    names = batch.column(0).dictionary_encode()
    # Long texts are cut where a piece ends, so that no phrase is cut.
    ends = [PIECE_END.search(data, int(i)) for i in range(BLOCK_BYTES, len(data), BLOCK_BYTES)]
    cuts = np.union1d(bounds, np.array([e.end() for e in ends if e], dtype=np.int64))
    languages = names.indices.to_numpy()[np.minimum(np.searchsorted(bounds, cuts, side="right") - 1, batch.num_rows - 1)].astype(np.int64)
    for a, b in row_blocks(cuts, BLOCK_BYTES):
        part, inner = data[cuts[a] : cuts[b]], cuts[a : b + 1] - cuts[a]
        words, starts, followed = _words(part, inner)
        if len(starts):
            found = words.dictionary_encode()
            of_word = languages[a:b][np.searchsorted(inner, starts, side="right") - 1]
            yield Block(of_word, found.indices.to_numpy(), followed, names.dictionary, found.dictionary)


@dataclass
class Phrases:
    """The different phrases of one size in a block."""

    size: int
    at: np.ndarray  # where each begins, at one of its places
    marks: np.ndarray
    times: np.ndarray
    proposed: np.ndarray
    covered: np.ndarray  # whether an earlier pass has counted it


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different keys, a place of each, which of them stands at each place, and how often each occurs."""
    found, codes, times = np.unique(keys, return_inverse=True, return_counts=True)
    at = np.empty(len(found), dtype=np.int64)
    at[codes] = np.arange(len(keys))  # any place does, so the sort needn't keep their order
    return found, at, codes, times


def _phrases(block: Block, longest: int, wanted: Proposals | None, counted: Proposals | None) -> Iterator[Phrases]:
    """Phrases whose parts are all proposed in ``wanted``, shorter ones first; without it, all are.

    ``counted`` are the proposals of the pass before.  It covered every single
    word, and a longer phrase if both phrases that are one word shorter were
    covered and proposed.
    """
    _, at, codes, times = _distinct(block.languages * len(block.spelled) + block.words)
    marks = mix(_text_marks(block.spelled)[block.words[at]] + _text_marks(block.names)[block.languages[at]] * _STEP)
    covered = np.full(len(marks), counted is not None)
    places = np.arange(len(block.words))
    for size in range(1, longest + 1):
        if size > 1:
            # A phrase is two that are one word shorter, side by side.
            code_at = np.full(len(block.words) + 1, -1)
            code_at[places] = np.where(proposed[codes], codes, -1)
            places = places[(code_at[places] >= 0) & (code_at[places + 1] >= 0) & block.followed[places]]
            if not len(places):
                return
            pairs, at, codes, times = _distinct(code_at[places] * len(marks) + code_at[places + 1])
            left, right = pairs // len(marks), pairs % len(marks)
            marks, covered = mix(marks[left] * _STEP + marks[right]), before[left] & before[right]
        proposed = wanted.has(marks) if wanted else np.ones(len(marks), dtype=bool)
        before = covered & counted.has(marks) if counted else np.zeros(len(marks), dtype=bool)
        yield Phrases(size, places[at], marks, times, proposed, covered)


def _packed(marks: np.ndarray, parts: int) -> pa.RecordBatch:
    """Marks by part, the lower 32 bits of each."""
    marks = np.sort(marks & np.uint64((parts << 32) - 1))
    part = (marks >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    offsets = (4 * np.append(first, len(marks))).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(marks.astype(np.uint32))])
    return pa.RecordBatch.from_arrays([pa.array(part[first]), packed], ["part", "marks"])


def frequent_marks(
    texts: DataFrame, least: int, longest: int, parts: int, wanted: Proposals | None = None, counted: Proposals | None = None
) -> DataFrame:
    """Marks (``mark``) of phrases in ``texts`` (``lang``, ``text``) that occur at least ``least`` times.

    With proposals only those of their border, without what the pass that had
    the proposals ``counted`` has counted already.  ``parts`` is a power of two.
    """
    context = texts.sparkSession.sparkContext
    wanted, counted = (p and context.broadcast(p) for p in (wanted, counted))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                border = []
                for found in _phrases(block, longest, wanted and wanted.value, counted and counted.value):
                    rows = np.flatnonzero(~found.proposed & ~found.covered) if wanted else slice(None)
                    # Whether there are more than enough makes no difference.
                    border.append(np.repeat(found.marks[rows], np.minimum(found.times[rows], least)))
                yield _packed(np.concatenate(border), parts)

    def frequent(group: pa.Table) -> pa.Table:
        data, _ = text_bytes(group["marks"].combine_chunks())
        marks, times = np.unique(data.view(np.uint32), return_counts=True)
        return pa.table({"mark": marks[times >= least].astype(np.int64) | group["part"][0].as_py() << 32})

    return texts.select("lang", "text").mapInArrow(pack, "part int, marks binary").groupBy("part").applyInArrow(frequent, "mark long")


def count_phrases(texts: DataFrame, longest: int, wanted: Proposals) -> DataFrame:
    """How often the proposed phrases occur in ``texts`` (``lang``, ``text``); an empty phrase has the number of words."""
    wanted = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                _, first, times = np.unique(block.languages, return_index=True, return_counts=True)
                yield _spelled(block, first, 0, times)
                for found in _phrases(block, longest, wanted.value, None):
                    yield _spelled(block, found.at[found.proposed], found.size, found.times[found.proposed])

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, phrase binary, times long")
    return counts.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def _spelled(block: Block, first: np.ndarray, size: int, times: np.ndarray) -> pa.RecordBatch:
    parts = [block.spelled.take(pa.array(block.words[first + i])) for i in range(size)] or [pa.array([b""] * len(first), pa.binary())]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))
    return pa.RecordBatch.from_arrays(
        [block.names.take(pa.array(block.languages[first])), phrases, pa.array(times)], ["lang", "phrase", "times"]
    )


def frequent_phrases(
    documents: DataFrame, least: int, longest: int, share: float = 0.2, table_bytes: int = 1 << 22, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in a language, with its exact count.

    About ``share`` of the documents propose phrases.  The result doesn't depend
    on them, only the number of passes does, which is at most ``longest`` + 1.
    The empty phrase stands for all words of a language.
    """
    texts = documents.select(F.coalesce(language_column, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(LEAST_PARTS, 1 << (size // PART_BYTES).bit_length())
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    likely = frequent_marks(sample, max(2, int(least * share)), longest, parts)
    wanted, counted = Proposals(np.zeros(table_bytes // 8, np.uint64)).joined_by(likely), None
    # The n-th pass leaves no frequent phrase of n words out.
    for _ in range(longest):
        wider = wanted.joined_by(frequent_marks(texts, least, longest, parts, wanted, counted))
        if np.array_equal(wider.bits, wanted.bits):
            break
        wanted, counted = wider, wanted
    counts = count_phrases(texts, longest, wanted).where((F.col("times") >= least) | (F.col("phrase") == F.lit(b"")))
    phrase = F.col("phrase").cast("string")
    words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ", -1)))
    return stored(counts.select("lang", phrase.alias("phrase"), words.alias("size"), "times"), "frequent-phrases")


def _part(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def mine_collocations(
    documents: DataFrame,
    least: int = 10,
    longest: int = 3,
    most: int = 2000,
    inside: int = 50,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    breaks, pieces into words at spaces and tabs.  A candidate has 2 to
    ``longest`` words and occurs ``a >= least`` times within pieces.  Cut in
    two, with parts that occur ``l`` and ``r`` times, it scores
    ``floor(1000000 a a / (l r))``; its lowest-scoring cut counts, the first of
    equals.  A candidate is dropped if a longer one that contains it occurs at
    least ``inside`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``, best first, then by ``a`` and the
    phrase's bytes.  A null text is empty, a null language ``und``.  Repeated
    rows count each time.  Other columns are ignored.
    """
    found = frequent_phrases(documents, least, longest, text_column=text_column, language_column=language_column)
    words = found.where("size between 1 and %d" % (longest - 1))
    candidates = found.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), F.split("phrase", " ", -1).alias("words"))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": _part(F.lit(1), F.col("cut")), "right": _part(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(words.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    score = F.expr("cast(1000000 as decimal(7)) * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    spans = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    longer = candidates.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < inside * F.col("a")))

    kept = kept.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score").withColumn("part", F.pmod(F.hash("phrase"), F.lit(RANKING_PARTS)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task sorts all phrases of a language.
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    totals = found.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
