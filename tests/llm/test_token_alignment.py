"""Tokenizer alignment against a plain walk through both token lists."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arrlens.llm import token_alignment
from arrlens.llm.token_alignment import align_tokenizers, diagonal_cuts, group_numbers

SCHEMA = "doc_id long, text string, n_a string, pair string"


@pytest.mark.parametrize("steps", [1, 2, 7, 1000])
def test_groups_end_where_both_sides_do(steps):
    rng = np.random.default_rng(steps)
    for size in (1, 5, 60, 300):
        a, b = (np.append(np.sort(rng.choice(np.arange(1, 400), size, replace=False)), 400) for _ in range(2))
        shared = np.intersect1d(a, b)
        for got, ends in zip(group_numbers(a, b, steps), (a, b), strict=True):
            assert got.tolist() == [int((shared < e).sum()) for e in ends]
        work = np.diff(np.array(diagonal_cuts(a, b, steps)).sum(axis=0))
        assert work.sum() == len(a) + len(b) and work.max() <= steps + 1


def made_up_texts():
    rng = random.Random(7)
    words = ["the", "tokenizer", "Straße", "naïve", "日本語", "🙂", "<|endoftext|>", "<s>", "<0x41>", "don't", "1234567", "\n\n", "\t", "  ", "x" * 30, "\x00"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    return texts + [None, "", " ", "\n", "a", "a ▁ b", "▁", "é ﬁ", texts[0], texts[0], " lead", "trail "] + [" ".join(rng.choice(words) for _ in range(3000))]


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    documents, counts = [], Counter()
    for text in texts:
        groups = []
        if text:
            data, a, b = (" " + text).encode(), first.encode(" " + text, add_special_tokens=False), second.encode(text)
            letters = token_alignment._byte_letters()
            sides = [
                (a.ids, [bytes(letters[c] for c in t) for t in a.tokens]),
                (b, [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]),
            ]
            if all(b"".join(t) == data for _, t in sides):
                ends = [{sum(map(len, t[: i + 1])): i for i in range(len(t))} for _, t in sides]
                done = [0, 0]
                for end in sorted(set(ends[0]) & set(ends[1])):
                    upto = [e[end] + 1 for e in ends]
                    groups.append(tuple(ids[i:j] for (ids, _), i, j in zip(sides, done, upto, strict=True)))
                    done = upto
        documents.append(groups)
        counts.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for groups in documents:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            *(sum(len(g[i]) for g in groups) for i in (0, 1)),
            len(groups),
            len(links),
            sum(counts[p] == highest[p[0]] for p in links),
            sum(counts[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize(("block", "most_broadcast"), [(1 << 18, 10**6), (500, 0)])
def test_documents_match_a_plain_walk(spark, monkeypatch, block, most_broadcast):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    texts = made_up_texts()
    rows = [(i if i % 9 else None, t, "x", "y") for i, t in enumerate(texts)]
    got = align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3), most_broadcast=most_broadcast).collect()
    wanted = [(r[0], *found) for r, found in zip(rows, plain_alignment(texts), strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).count() == 0
