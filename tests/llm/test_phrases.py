"""Phrase mining against a plain count of every phrase, over small made-up texts."""

import random
import re
from collections import Counter

import pytest

from arrlens.llm import phrases
from arrlens.llm.phrases import mine_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, size string"


def made_up_rows(seed):
    """Texts made up from few words, with nulls, copies and odd white space."""
    rng = random.Random(seed)
    words = ["a", "B", "b", "New", "york", "é", "É", "\x00", "a-b", "'"]
    between = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r", " ;", "\x0b", " "]
    texts = ["".join(rng.choice(words) + rng.choice(between) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += ["new york city"] * 30 + [None, "", " . ", "a b " * 4000, "x y z" * 12]
    return [(i, t, rng.choice(["en", "en", "de", None, "und", ""]), "x", "y") for i, t in enumerate(texts)]


def plain_collocations(rows, least, longest, most, inside):
    counts = Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = tuple(re.findall("[^ \t]+", piece))
            counts[lang, ()] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang, words[i : i + k]] += 1
    frequent = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    rows = []
    for (lang, words), a in frequent.items():
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
        longer = [n for (other, w), n in frequent.items() if other == lang and len(w) > len(words) and f" {' '.join(words)} " in f" {' '.join(w)} "]
        if not any(100 * n >= inside * a for n in longer):
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    found, ranks = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= most:
            found.append((lang, ranks[lang], phrase.decode(), -a, left, right, counts[lang, ()], -score))
    return found


@pytest.mark.parametrize(("seed", "longest", "most", "inside"), [(1, 3, 2000, 50), (2, 4, 9, 80), (3, 2, 2000, 50)])
def test_phrases_match_a_plain_count(spark, monkeypatch, seed, longest, most, inside):
    rows = made_up_rows(seed)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), 10, longest, most, inside)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, longest, most, inside)


@pytest.mark.parametrize(("share", "table_bytes"), [(0.0, 1 << 16), (0.0, 8), (0.3, 1 << 16), (1.0, 1 << 16)])
def test_the_sample_never_changes_the_result(spark, share, table_bytes):
    rows = made_up_rows(4)
    got = phrases.frequent_phrases(spark.createDataFrame(rows, SCHEMA), 10, 3, share, table_bytes).collect()
    assert len(got) == len({(r.lang, r.phrase, r["size"]) for r in got})
    full = phrases.frequent_phrases(spark.createDataFrame(rows, SCHEMA), 10, 3, 1.0).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, full))


def test_large_counts_score_exactly(spark, monkeypatch):
    made_up = [("en", "", 0, 10**15 - 1), ("en", "a", 1, 10**14 + 7), ("en", "b", 1, 10**14 + 9), ("en", "a b", 2, 10**14 + 1)]
    found = spark.createDataFrame(made_up, "lang string, phrase string, size int, times long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *args, **more: found)
    (row,) = mine_collocations(found).collect()
    a, left, right = 10**14 + 1, 10**14 + 7, 10**14 + 9
    assert row.score == 10**6 * a * a // (left * right)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
