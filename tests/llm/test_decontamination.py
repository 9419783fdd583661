"""Benchmark passages planted in made-up documents, against a brute-force search."""

import random
import re
from collections import Counter

from arrlens.llm.decontamination import find_benchmark_passages


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def split(text):
    return re.findall(r"\w+", (text or "").lower())


def brute(texts, items):
    found = {}
    for doc, text in texts:
        words = split(text)
        for item, passage in items:
            want = split(passage)
            for i in range(max(1, len(words) - len(want) + 1)):
                a, b = shingles(words[i : i + len(want)]), shingles(want)
                if a and b and (a & b).total() / (a | b).total() >= 0.8:
                    found[doc, item] = max(found.get((doc, item), 0), (a & b).total() / (a | b).total())
    return found


def test_planted_items_are_found_and_nothing_else(spark):
    rng = random.Random(1)

    def prose(count):
        return [rng.choice("abcdefgh") + rng.choice("uvwxyzé") for _ in range(count)]

    items = [(i, " ".join(prose(rng.randint(6, 50)))) for i in range(30)] + [(90, "too short"), (91, None), (None, " ".join(prose(20)))]
    texts = []
    for i in range(120):
        words = prose(rng.randint(0, 300))
        if i % 2:
            planted = items[i % 30][1].upper().split()
            if i % 3 == 0:
                planted[-1] = "changed"
            if i % 5 == 0:
                planted[len(planted) // 2] = "changed"
            words[len(words) // 2 : len(words) // 2] = planted
        texts.append((i, ", ".join(words)))
    texts += [(500, items[3][1]), (501, None), (502, ""), (503, "too short"), (None, items[-1][1])]
    for i, count in enumerate((60, 120, 200)):
        words = prose(count)
        items.append((200 + i, " ".join(words)))
        swapped = words[count // 2 :] + words[: count // 2]
        texts.append((600 + i, " ".join(prose(40) + swapped + prose(40))))
        texts.append((610 + i, " ".join(swapped)))
    documents = spark.createDataFrame([(*t, 1) for t in [*texts, texts[1]]], "doc_id long, text string, similarity int")
    got = find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == {k: round(v, 9) for k, v in brute(texts, items).items()}
    assert {(600 + i, 200 + i) for i in range(3)} <= {(r.doc_id, r.item_id) for r in got}
    assert len(got) > 40 and len({(r.doc_id, r.item_id) for r in got}) == len(got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_benchmark_passages(none, items).count() == 0
    assert find_benchmark_passages(some, items.limit(0)).count() == 0
    assert find_benchmark_passages(some, items).count() == 1
