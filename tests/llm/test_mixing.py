"""Source mixing on small made-up tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from arrlens.llm.mixing import capped_targets, mix_sources, training_order
from arrlens.llm.queries import source_mix

SCHEMA = "doc_id long, text string, source string, size string, target int"


def made_up(spark):
    """Made-up documents of a hot source, small ones, a null source and odd texts."""
    rows = [(i, "w " * (i % 17), "big" if i % 3 else f"s{i % 4}", "x", 0) for i in range(900)]
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(["a\tb", None, "", " \n", "é " * 5000])]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert capped_targets([100, 100, 100], [1, 2, 3], 3) == pytest.approx([50, 100, 150])
    assert capped_targets([10, 100, 1000], [3, 2, 1], 3) == pytest.approx([30, 300, 780])
    assert capped_targets([0, 5], [1, 1], 3) == pytest.approx([0, 5]) and capped_targets([], [], 3) == []


def test_each_source_gives_its_target(spark):
    rows, documents = made_up(spark)
    got = mix_sources(documents).collect()
    sizes = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    assert {r.doc_id: r["size"] for r in got} == sizes
    order = sorted({r[2] for r in rows if r[2]}) + [None]
    by_source, taken = Counter(), defaultdict(int)
    for r in rows:
        by_source[r[2]] += sizes[r[0]]
    want = dict(zip(order, capped_targets([by_source[s] for s in order], [1, 2, 3, 1, 2, 3][: len(order)], 3), strict=True))
    for r in got:
        assert r.source_size == by_source[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in order)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(documents.repartition(7)).collect()))


def test_the_mix_turns_to_heavier_sources(spark):
    rows = [(i, "w " * 10, "abc"[i % 3]) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    order = training_order(mixed, tilt=0.8)
    assert order.agg(F.sum("words")).first()[0] == 30000
    shares = order.groupBy(F.floor(F.col("position") * 2).alias("half")).pivot("source").agg(F.sum("words")).orderBy("half").collect()
    assert shares[0]["a"] > shares[1]["a"] and shares[0]["c"] < shares[1]["c"]
    places = [r.position for r in order.collect()]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1


def test_every_document_has_its_positions(spark, tmp_path):
    rows, documents = made_up(spark)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mix(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    positions, words = defaultdict(list), Counter()
    for r in training_order(mix_sources(documents)).collect():
        positions[r.doc_id].append(r.position)
        words[r.doc_id] += r.words
    assert any(not r.taken for r in got) and any(len(r.positions) > 1 for r in got)
    assert all(r.positions == pytest.approx(positions[r.doc_id]) and r.taken == words[r.doc_id] for r in got)
    first = [r.positions[0] if r.positions else 2 for r in got]
    assert first == sorted(first)


def test_no_rows(spark):
    mixed = mix_sources(spark.createDataFrame([], SCHEMA))
    assert mixed.count() == 0 and training_order(mixed).count() == 0
