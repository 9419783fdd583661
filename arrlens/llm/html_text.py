"""Main text of web pages, by block rules in two passes.

A page is cut into blocks of text.  The first pass decides each block by the
share of stop words, its length and the share of text in links, and by what it
lies in: menus, forms, adverts and the like are never main text.  Short blocks
stay open.  In the second pass they take the label of the nearest decided
block, where leaving an element makes the way longer.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it of on or that the this to was were which with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au dans de des du elle en est et la le les par pas pour que qui sur un une "
    "al como con del el es las los no para por se su una y".split()
)
#: Elements whose text is never main text.
EXCLUDED = frozenset("head nav footer aside button select option dialog menu label fieldset".split())
#: Elements whose content is not text to read; an annotation repeats its formula in another notation.
HIDDEN = r"script|style|noscript|template|svg|annotation|annotation-xml|iframe|object|canvas|textarea|audio|video"
#: Elements that run on within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark meta link "
    "q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
#: Words in a class, id or role that mark something other than the article.
MARKS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comments comment consent cookie cookies copyright "
    "dialog disqus footer gdpr legal login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words in a class or id that mark the article itself; these win, except over reader comments.
CONTENT = frozenset("article body content entry main page post story text wrapper container".split())
TALK = frozenset("comment comments disqus replies respond".split())
#: Words that may stand beside a mark in one name, as in ``share-buttons``; with any other word the name marks nothing.
BESIDE = frozenset(
    "a bar block bottom box buttons column fixed form header icons inner item items left links list main mobile module notice "
    "overlay page panel post posts primary right secondary section site slot sticky top unit wrap wrapper container content area thread".split()
)

INSIDE_TAG = r"""(?:[^<>"']|"[^"]*"|'[^']*')*"""
#: Of the hidden elements only svg and annotations may close themselves; the others run to their closing tag.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>])(?:(?:(?<=<svg)|(?<=<annotation)|(?<=<annotation-xml)){INSIDE_TAG}/>|.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][a-z0-9:-]*)({INSIDE_TAG})>|<[!?][^>]*>|[^<]+|<",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=<>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WORD = re.compile(r"[^\W\d_]+")
LONG, LINKED, STOPPED = 60, 0.5, 0.15
#: What leaving or entering an element adds to the way to a neighbour.
STEP_OUT = 10


@dataclass
class Block:
    holder: int
    excluded: bool
    main: bool
    form: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def label(self) -> bool | None:
        """Whether this is main text; None if it must be told from its neighbours."""
        if self.excluded or self.linked > LINKED * len(self.text):
            return False
        if len(self.text) < LONG:
            return None
        words = WORD.findall(self.text.lower())
        return True if sum(w in STOP_WORDS for w in words) >= STOPPED * max(1, len(words)) else None


def _excluded(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in EXCLUDED or tag == "header" and not in_main:
        return True
    given = {m[1].lower(): (m[2] or "").strip("\"'") for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in given or given.get("aria-hidden", "").lower() == "true" or UNSEEN.search(given.get("style", "")):
        return True
    if tag in ("html", "body", "main", "article", "form"):
        return tag in ("article", "form") and _marks(given, TALK, False)
    return _marks(given, TALK, False) or _marks(given, MARKS, True)


def _marks(given: dict[str, str], marks: frozenset[str], content_wins: bool) -> bool:
    """Whether a class, id or role is one of the marks, alone or beside words that add nothing."""
    names = [[w.lower() for w in NAME_WORD.findall(n)] for a in ("class", "id", "role") for n in given.get(a, "").split()]
    if content_wins and any(w in CONTENT for name in names for w in name):
        return False
    return any(not marks.isdisjoint(name) and all(w in marks or w in MARKS or w in BESIDE for w in name) for name in names)


def blocks(page: str) -> list[Block]:
    """The page's blocks that have text, in page order."""
    out: list[Block] = []
    # Open elements: name, whether they are excluded, whether they hold the article, a number, and that of their form.
    stack, opened, links = [("", False, False, 0, 0)], 0, 0
    block = None
    for token in TOKEN.finditer(page):
        tag, piece = token[3], token[0]
        if tag is None:
            if token[1] or piece.startswith(("<!", "<?")):
                continue
            if block is None:
                holder = next(s for s in reversed(stack) if s[0] not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6"))
                block = Block(holder[3], *stack[-1][1:3], stack[-1][4])
                out.append(block)
            piece = html.unescape(piece)
            block.parts.append(piece)
            block.linked += len(piece.strip()) if links else 0
            continue
        tag = tag.lower()
        if tag in INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if tag == "a" else links
            if tag == "br" and block:
                block.parts.append(" ")
            continue
        block, links = None, 0
        if token[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            stack = stack[:at] if at else stack
        elif tag not in VOID:
            if stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                stack.pop()
            if tag in ("article", "main"):
                # A menu that was never closed ends here.
                stack = stack[: next((i for i, s in enumerate(stack) if s[0] == "nav"), len(stack))]
            _, excluded, main, _, form = stack[-1]
            main = main or tag in ("article", "main")
            opened += 1
            form = form or opened * (tag == "form")
            stack.append((tag, excluded or _excluded(tag, token[4], main), main, opened, form))
    for block in out:
        block.text = " ".join("".join(block.parts).split())
    out = [b for b in out if b.text]
    # A form is no main text, unless the page was put into it: then it holds most of what reads like an article.
    read = [(b.form, len(b.text)) for b in out if b.label()]
    for form in {b.form for b in out} - {0}:
        if 2 * sum(n for f, n in read if f == form) <= sum(n for _, n in read):
            for block in out:
                block.excluded |= block.form == form
    return out


def main_text(page: str | None) -> str:
    found = blocks(page or "")
    labels = [b.label() for b in found]
    # The nearest decided block on either side, and how far away it is.
    ways: list[list[tuple[float, bool | None]]] = [[], []]
    for side, order in ((0, range(len(found))), (1, range(len(found) - 1, -1, -1))):
        way, label, last = float("inf"), None, None
        for i in order:
            way += 1 + STEP_OUT * (last is not None and found[i].holder != found[last].holder)
            ways[side].append((way, label))
            if labels[i] is not None:
                way, label = 0, labels[i]
            last = i
    ways[1].reverse()
    kept = []
    for block, label, before, after in zip(found, labels, *ways, strict=True):
        if label is None:
            way, label = min(before, after, key=lambda x: x[0])
            # With nothing decided beside it in its own element, an article's text is main text.
            if label is None or block.main and way > STEP_OUT:
                label = True
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The main text of every page, read whole.

    Blocks are joined by line breaks; white space within a block is one space
    and character references are decoded.  Returns the id, the columns in
    ``keep`` and ``text``, which is empty for pages that are null, empty or
    without main text.  Rows are judged one by one; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])

    chosen = pages.select(id_column, *keep, F.col(html_column).alias("text"))
    return chosen.mapInArrow(extract, chosen.schema)
