"""Passage and string removal against brute force over small made-up texts."""

import random
from collections import defaultdict

import numpy as np
import pytest

from arrlens.llm import window_runs as shared
from arrlens.llm.arrays import BYTE_VALUES, window_runs
from arrlens.llm.passages import remove_repeated_passages
from arrlens.llm.suffixes import multikey_sort, remove_repeated_strings

SCHEMA = "doc_id long, text string, kept string, doc long"


def made_up_rows(seed):
    """Texts made up from few words, with shared passages, nulls, copies and a null id."""
    rng = random.Random(seed)
    words = ["ab", "b", "c\t", "é", "a b", "\x00", "\n"]
    passage = " ".join(rng.choice(words) for _ in range(30))
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [t[: len(t) // 2] + passage + t[len(t) // 2 :] for t in texts[:20]] + texts[:10] + [passage] * 5
    texts += [None, "", " ", "ab " * 3000]
    rng.shuffle(texts)
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts)]
    return rows + [(None, passage + " ab", "x", 1)]


def brute_passages(rows, window):
    first, found = {}, {}
    for doc, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if first.setdefault(key, (doc, i)) != (doc, i):
                gone |= set(range(i, i + window))
        found[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return found


def brute_strings(rows, length, keep_first=False):
    places = defaultdict(list)
    data = [(r[1] or "").encode() for r in rows]
    for d, text in enumerate(data):
        for i in range(len(text) - length + 1):
            places[text[i : i + length]].append((d, i))
    gone = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for d, i in sorted(found, key=lambda f: (rows[f[0]][0] is not None, rows[f[0]][0], f[1]))[int(keep_first) :]:
                gone[d] |= set(range(i, i + length))
    out = {}
    for d, text in enumerate(data):
        spans = sum(i - 1 not in gone[d] for i in gone[d])
        out[rows[d][0]] = (len(text), len(gone[d]), spans, bytes(b for i, b in enumerate(text) if i not in gone[d]))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_brute_force(spark, seed):
    rows = made_up_rows(seed)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window=8, gram=3)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == brute_passages(rows, 8)


@pytest.mark.parametrize("seed", [3, 4])
def test_strings_match_brute_force(spark, seed):
    rows = made_up_rows(seed)
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5), length=20, gram=6)
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got.collect()} == brute_strings(rows, 20)


def test_the_first_of_equal_strings_can_stay(spark):
    rows = made_up_rows(5)
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5), length=20, gram=6, keep_first=True)
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got.collect()} == brute_strings(rows, 20, keep_first=True)


@pytest.mark.parametrize(("seed", "most"), [(6, 1), (7, 3)])
def test_texts_around_common_minimisers_match_brute_force(spark, monkeypatch, seed, most):
    monkeypatch.setattr(shared, "MOST_TOGETHER", most)
    rows = made_up_rows(seed)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(table, window=8, gram=3).collect()} == brute_passages(rows, 8)
    for keep_first in (False, True):
        got = remove_repeated_strings(table, length=20, gram=6, keep_first=keep_first)
        assert {r[0]: (*r[1:4], bytes(r[4])) for r in got.collect()} == brute_strings(rows, 20, keep_first)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == 0
    assert remove_repeated_strings(none).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e f", None, None)] * 2, SCHEMA)
    assert [r.n_removed for r in remove_repeated_passages(twice, 4, 2).collect()] == [0, 0]
    assert [r.n_removed for r in remove_repeated_strings(twice, 5, 2).collect()] == [11, 11]


def test_documents_without_an_id_are_judged_apart(spark):
    twice, lone = "a b c d e f g h a b c d e f", "k l m n o p q r s t u v w x"
    rows = spark.createDataFrame([(None, twice, None, None), (None, lone, None, None)], SCHEMA)
    passages = remove_repeated_passages(rows, 5, 2).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept_text) for r in passages) == [(None, 0, lone), (None, 6, "a b c d e f g h")]
    strings = remove_repeated_strings(rows, 9, 3).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in strings) == [(None, 0, lone.encode()), (None, 22, b" g h ")]


def test_multikey_sort_orders_like_python():
    rng = random.Random(5)
    texts = [bytes(rng.choice([0, 1, 255]) for _ in range(rng.randint(0, 30))) for _ in range(500)]
    texts += texts[:50]
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    order, common = multikey_sort(data, np.cumsum(sizes) - sizes, sizes)
    got = [texts[i] for i in order]
    assert got == sorted(texts)
    for a, b, n in zip(got, got[1:], common[1:], strict=False):
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def test_each_window_lies_in_one_run():
    rng = np.random.default_rng(6)
    bounds = np.concatenate([[0], np.cumsum(rng.integers(0, 40, 100))])
    runs = window_runs(BYTE_VALUES[rng.integers(0, 3, bounds[-1])], bounds, 10, 3)
    got = [(r, f + k) for r, f, n in zip(runs["row"], runs["first"], runs["windows"], strict=True) for k in range(n)]
    assert sorted(got) == [(r, i) for r, n in enumerate(np.diff(bounds)) for i in range(n - 9)]
