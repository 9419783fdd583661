"""Held-out accuracy of the trained models on made-up languages, insults and junk, and their odd rows."""

import random

import numpy as np
import pytest

from arrlens.llm import language, quality, toxicity

ODD = [(900, None), (901, ""), (902, "12 34 !!"), (903, "\x00\n\n"), (None, "aba aba"), (904, "ab " * 40000)]


def word(rng, letters):
    return "".join(rng.choice(letters) for _ in range(rng.randint(2, 7)))


def made_up(rng, letters, lines, junk=0.0, insult=0.0):
    """Made-up lines of words; some are junk of symbols, some hold an invented insult."""
    out = []
    for _ in range(lines):
        words = [word(rng, letters) for _ in range(rng.randint(3, 12))]
        if rng.random() < junk:
            words = [w + "###" for w in words]
        if rng.random() < insult:
            words.insert(1, rng.choice(["zorkface", "zorkhead", "blunthog"]))
        out.append(" ".join(words) + ".")
    return "\n".join(out)


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    letters = {"aa": "abcdeé", "bb": "defghß", "cc": "ghijkö"}
    rows = [(i, made_up(rng, letters[name], 3), name) for i in range(600) for name in [rng.choice(list(letters))]]
    rows = [*rows, *((i, t, None) for i, t in ODD)]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, score int")
    model = language.fit_language_model(documents.where("doc_id < 400"))
    got = {r.doc_id: r for r in language.identify_language(documents, model).collect()}
    held = [r for r in rows if r[2] and r[0] >= 400]
    assert np.mean([got[i].lang_pred == name for i, _, name in held]) > 0.95
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und"] * 4
    assert got[904].lang_pred == "aa" and all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows)


def test_network_slopes_match_differences():
    rng = np.random.default_rng(2)
    reader = language.Reader(rng.normal(size=(9, 256)) * 0.3, rng.normal(size=(9, 3)) * 0.3)
    columns = rng.integers(0, 256, (6, 4)).astype(np.uint8)
    above = rng.normal(size=(6, 3, 4)).astype(np.float32)
    _, inner = reader.read(columns, keep=True)
    _, slopes = reader.slopes(columns, inner, above)
    for at in [(0, 0), (4, 1), (8, 2)]:
        values = []
        for step in (1e-2, -1e-2):
            reader.states[at] += step
            values.append((reader.read(columns)[0] * above).sum())
            reader.states[at] -= step
        assert slopes[at] == pytest.approx((values[0] - values[1]) / 2e-2, abs=0.02)


def test_insults_are_found_and_located(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, "abcdefgh", 6, insult=0.4 * (i % 4 == 0))) for i in range(800)]
    labels = [(i, int("zork" in t or "blunthog" in t)) for i, t in rows]
    documents = spark.createDataFrame([*rows, *ODD], "doc_id long, text string")
    model = toxicity.fit_toxicity_model(documents, spark.createDataFrame(labels[:600], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(documents, model).collect()}
    assert np.mean([got[i].predicted == y for i, y in labels[600:]]) > 0.97
    for i, y in labels[600:]:
        if y and got[i].predicted:
            assert all("zork" in s or "blunthog" in s for s in got[i].offending)
    assert [got[i].score for i in (900, 901)] == [0, 0] and got[904].predicted == 0


def test_junk_lines_lower_quality(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, "abcdefgh", 6, junk=0.9 * (i % 3 == 0))) for i in range(600)]
    documents = spark.createDataFrame([*rows, *ODD], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int("###" not in t)) for i, t in rows[:400]], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(documents, quality.fit_quality_model(documents, labels)).collect()}
    assert np.mean([got[i].predicted == ("###" not in t) for i, t in rows[400:]]) > 0.95
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got.values())


def test_marginals_match_all_labellings():
    from itertools import product

    rng = np.random.default_rng(5)
    odds, bonds = rng.normal(size=5), rng.normal(size=(2, 2))
    weight = {
        y: np.exp(sum(odds[i] * y[i] for i in range(5)) + sum(bonds[a, b] for a, b in zip(y, y[1:], strict=False)))
        for y in product((0, 1), repeat=5)
    }
    good, pairs, total = quality.marginals(odds, np.array([0, 5]), bonds)
    everything = sum(weight.values())
    assert good == pytest.approx([sum(w for y, w in weight.items() if y[i]) / everything for i in range(5)])
    assert total == pytest.approx(np.log(everything)) and pairs.sum() == pytest.approx(4)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int, quality int")
    some = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert language.identify_language(some, language.fit_language_model(none)).first().lang_pred == "und"
    assert toxicity.score_toxicity(some, toxicity.fit_toxicity_model(none, none)).first().score == 0
    assert quality.score_quality(some, quality.fit_quality_model(none, none)).first().score == 0.5
