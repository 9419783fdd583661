"""Text of made-up pages, and the stages of the corpus pipeline one after another."""

import os
import random

import corpus_pipeline
from arrlens.llm.html_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="page">
<div id="cookie-notice">This site uses cookies and the data of all of its readers for adverts, as is usual.</div>
<header><h1>The Site</h1></header><nav><a href=/>Home</a> <a href=/b>News of the day</a></nav>
<div class="content with-sidebar"><article><header><h1>Caf&eacute; &amp; bar</h1></header>
<p>It is the first <b>bar</b> in the town that\n has   a garden, and it was full on the day that it opened.<br>So they say.
<p>Short.</p><script>var t = "</p>";</script><ul><li>The list is in the article, and it has to be kept as it is part of it.</li></ul>
<div class="ad">Buy the best of all of the cars in the town, as it is the day for it.</div>
<p title="a > b">End.</p></article></div>
<aside>Most of the people who read this have also read that on the other page of it.</aside>
<section id="comments"><p>I was in this bar and it is the worst of all of the bars in the whole of the town.</p></section>
<form><label>Name</label><input name=a></form><footer>&copy; The Site, all of the rights to it are with us and not with you.</footer>"""


def test_only_the_article_stays():
    assert main_text(PAGE).split("\n") == [
        "Café & bar",
        "It is the first bar in the town that has a garden, and it was full on the day that it opened. So they say.",
        "Short.",
        "The list is in the article, and it has to be kept as it is part of it.",
        "End.",
    ]


def test_text_after_elements_without_a_closing_tag_stays():
    for element in ('<svg class="x > y"/>', "<SVG />", "<math/>", "<video-js id=a></video-js>", "<audio-player>", "<svg><path d='M0'/></svg>"):
        assert main_text(f"<article><p>Before.</p>{element}<p>After.</p></article>") == "Before.\nAfter."
    assert main_text("<p>Before.</p><script src=a />var x</script><svg\n><text>No</text></svg><p>After.</p>") == "Before.\nAfter."


def test_captions_and_formulas_are_part_of_the_article():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding=tex>a=2</annotation></semantics></math>"
    page = f"<article><p>Here {formula} holds.</p><figure><img src=a><figcaption>The bar.</figcaption></figure></article>"
    assert main_text(page) == "Here a=2 holds.\nThe bar."


ARTICLE = "<p>It is the first bar in the town that has a garden, and it was full on the day that it opened.</p>"


def test_the_article_stays_in_common_surroundings():
    for start, end in (
        ('<article data-title="A hidden gem">', "</article>"),
        ('<div title="the hidden truth">', "</div>"),
        ('<div class="mt-2 hidden md:block">', "</div>"),
        ('<form id="aspnetForm"><nav><a href=/>Home</a></nav>', "<input type=submit></form>"),
        ("<form>", "</form>"),
        ("<nav><ul><li><a href=/>Home</a></li></ul><article>", "</article>"),
        ("<nav><a href=/>Home</a><main>", "</main>"),
        ('<div id="search-engines-explained">', "</div>"),
        ('<section class="social-policy">', "</section>"),
    ):
        assert main_text(f"<body>{start}{ARTICLE}{end}</body>") == ARTICLE[3:-4]


def test_what_surrounds_the_article_goes():
    talk = "<p>I was in this bar and it is the worst of all of the bars in the whole of the town.</p>"
    for start, end in (
        ('<article class="comment">', "</article>"),
        ('<section id="commentList"><article>', "</article></section>"),
        ("<form>", "<input name=mail></form>"),
        ("<div hidden>", "</div>"),
        ('<div HIDDEN="">', "</div>"),
        ("<div style='color: red; display: none'>", "</div>"),
        ('<div aria-hidden="true">', "</div>"),
        ('<div class="share-buttons">', "</div>"),
        ('<div class="site-footer">', "</div>"),
        ('<div role="navigation">', "</div>"),
    ):
        assert main_text(f"<body><article>{ARTICLE}{ARTICLE}</article>{start}{talk}{end}</body>") == "\n".join([ARTICLE[3:-4]] * 2)


def test_odd_pages(spark):
    odd = [(1, None, None), (2, "u", ""), (3, "u", "<"), (4, "u", "<p>Plain</p>"), (5, "u", "<script>x"), (5, "u", "a<b>c" * 20000)]
    got = extract_text(spark.createDataFrame(odd, "page_id long, url string, html string")).collect()
    assert [r.text[:10] for r in got] == ["", "", "<", "Plain", "", "acacacacac"]


def test_each_stage_does_its_part(spark, sf0001):
    rng = random.Random(1)

    def prose(count):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(count))

    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    item = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).first().text
    shared = prose(100)
    short = " ".join("".join(rng.choice("abcdefghij") for _ in range(3)) for _ in range(55))
    added = [
        (10_001, "123 456", None), (10_002, prose(200), None), (10_003, None, "en"), (10_004, prose(80) + " " + item, "en"),
        (10_005, prose(80) + " " + shared, "en"), (10_006, prose(90) + " " + shared, "en"),
    ]
    added += [(10_007, added[1][1], None), (10_008, f"{prose(80)} {short}", "en"), (10_009, f"{short} {prose(70)}", "en")]
    rows = spark.createDataFrame([(*a, None, 0) for a in added], documents.schema)
    kept = {}
    docs = documents.unionByName(rows)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "pipeline-test")
        kept[name] = {r.doc_id: r for r in docs.where("doc_id > 10000").collect()}
        if name != "source mix":
            assert docs.columns == documents.columns
    assert set(kept["language"]) == {10_002, *range(10_004, 10_010)}
    assert set(kept["near duplicates"]) == {10_002, 10_004, 10_005, 10_006, 10_008, 10_009}
    for passage, holders in ((shared, (10_005, 10_006)), (short, (10_008, 10_009))):
        assert len(passage) > 200 and sum(passage in kept["repeated strings"][i].text for i in holders) == 1
    assert set(kept["benchmark passages"]) == {10_002, 10_005, 10_006, 10_008, 10_009}
    assert docs.count() > 0 and {"position", "words", "pass"} <= set(docs.columns)
    cleaned = kept["benchmark passages"]
    assert kept["source mix"] and all(r.text == cleaned[i].text for i, r in kept["source mix"].items())


def test_repeated_rows_and_null_ids(spark, tmp_path):
    """Made-up documents, some delivered several times and some without an id."""
    rng = random.Random(2)

    def prose(count):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(count))

    item, again, lone, other, leaking = prose(40), prose(200), prose(200), prose(200), prose(100)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, again)] * 3 + [(None, lone), (None, other), (None, f"{leaking} {item}"), (2, prose(200)), (2, prose(150))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "pipeline-test")
        counts.append(docs.count())
    assert counts == [8, 6, 6, 5]
    got = sorted(((r.doc_id or 0, r.text) for r in docs.collect()))
    assert got == sorted([(1, again), (0, lone), (0, other), *rows[-2:]])


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "Some text", None, "web", 9), (2, "12 34", None, "web", 5), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.with_language(spark, docs, "").collect()] == rows[:1]
