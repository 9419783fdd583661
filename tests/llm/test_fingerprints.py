"""SimHash groups against brute force, piecewise hashes against plain edit distance; all texts are made up."""

import random

import xxhash
from pyspark.sql import functions as F

from arrlens.llm import piecewise, simhash
from arrlens.llm.components import component_ids


def brute_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(marks, distance):
    least = dict(marks)
    out = {}
    for start in sorted(least, key=least.get):
        if start in out:
            continue
        todo, seen = [start], {start}
        while todo:
            near = [m for m in least if m not in seen and (m ^ todo[-1]).bit_count() <= distance]
            todo.pop()
            todo += near
            seen |= set(near)
        out |= {m: min(least[s] for s in seen) for m in seen}
    return out


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["A", "b", "C\t", "é"]) for _ in range(rng.randint(0, 9))) for _ in range(250)]
    base = [rng.choice(["x", "y", "z"]) + str(rng.randint(0, 99)) for _ in range(400)]
    texts += [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 400, 10)] + [None, "", "one"]
    rows = [(5 * i, t, "x", 7) for i, t in enumerate(texts)]
    rows.append(rows[3])
    got = simhash.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int"), distance=2
    )
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    marks = {}
    for doc, text, *_ in rows:
        marks[brute_simhash(text)] = min(doc, marks.get(brute_simhash(text), doc))
    groups = reachable(marks, 2)
    assert len(set(groups.values())) < len(groups)
    want = [(doc, f"{brute_simhash(text):016x}", groups[brute_simhash(text)]) for doc, text, *_ in rows]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_groups_of_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicate_groups(spark.createDataFrame([(None, "a"), (2, "a"), (3, "b c d")], schema)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {None: None, 2: None, 3: 3}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    random.Random(2).shuffle(links)
    got = {r.node: r.component for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(3)
    for _ in range(1000):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        assert piecewise.edit_distance(a, b) == plain_distance(a, b)


def test_likeness_tells_edits_from_other_texts(spark):
    rng = random.Random(4)
    texts = [" ".join(str(rng.randint(0, 9999)) for _ in range(rng.randint(60, 3000))) for _ in range(60)]
    rows = [(t, t[: len(t) * 2 // 3] + u[: len(t) // 3], u) for t, u in zip(texts, texts[1:], strict=False)]
    df = spark.createDataFrame(rows, "text string, edited string, other string")
    df = df.select(*(piecewise.fingerprint_of(c).alias(c) for c in df.columns))
    got = df.select(piecewise.likeness_of("text", "edited").alias("near"), piecewise.likeness_of("text", "other").alias("far"))
    low, high = got.agg(F.min("near"), F.max("far")).first()
    assert low > 0.3 > 0.2 > high


def test_odd_texts_have_fingerprints():
    odd = [None, "", "x", "\x00" * 500, "a" * 5000, "ab\n" * 3000, "é" * 10]
    marks = [piecewise.fingerprint(t) for t in odd]
    assert marks[0] == marks[1] and len(set(marks[1:])) == 6
    assert all(len(m) < 600 for m in marks)
    assert piecewise.likeness(marks[0], marks[1]) == 1 and piecewise.likeness(marks[1], marks[2]) == 0
