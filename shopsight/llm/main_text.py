"""The main text of a web page: its maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive and tags negative,
and one linear scan finds the contiguous region with the highest sum: long runs
of text win, and runs broken up by much markup lose. The region is then extended
to the whole element that encloses it, so that a headline or a last line beside
an advert stays. How much a word or a tag
counts is learned from labelled pages: for every kind of element (name, and name
with class, id or role), the share of the words in it that belong to the main
text. Words in a kind that never holds main text count next to nothing, and its
tags cost most, so the region ends there; blocks of such a kind inside the region
are left out of the text. ``USUAL_CLUTTER`` stands in for kinds that no labelled
page has.

Pages whose author marked the article with an ``article`` element are labelled
by it. The element itself never counts as evidence, so pages without it are
judged alike.

An element without class, id or role is judged by what encloses it and by whether
it holds mostly links: a list in a menu says nothing about the lists of a text.
If it is neither clutter by name nor made of links, its words stay in the text.

A null or empty page, or one without main text, gives an empty text. Cut-off and
unclosed markup is read as far as it goes.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages at most that the weights are learned from; the driver reads them.
LABELLED_PAGES = 500

#: Words in element names, classes, ids and roles that stand for anything but the main text.
USUAL_CLUTTER = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments contentinfo cookie "
    "cookies dialog disqus footer form head header menu modal nav navbar navigation newsletter notice pager popup "
    "promo related reply search share sidebar social sponsor sponsored subscribe title toolbar widget".split()
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|iframe|svg|textarea|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-z][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[a-z]+")

_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup td th time tt u var wbr".split()
)
#: A cell or a line break parts words but not blocks.
_SPACING = frozenset(["br", "td", "th", "img"])
#: Elements whose kind tells what their words are; they nest and are closed by their own end tag.
_HOLDERS = frozenset(
    "article aside blockquote details dialog div dl fieldset figure footer form head header main menu nav ol section table "
    "title ul".split()
)
#: These never count as evidence, whatever they are called.
_FRAMES = frozenset(["article", "body", "main"])
#: What is in one of these is told from what lies directly in the page.
_BLOCKS = frozenset(["article", "div", "main", "section"])
_ARTICLES = frozenset(["article", "main"])
#: Parts of a text, never the whole of it.
_PARTS = frozenset("blockquote details dl figure ol section table ul".split())

_TAG_COST = 0.05
_CLUTTER_COST = 3.0
_LEAST_WORD = 0.001


class _Element:
    """An element that holds text: its place among the pieces, and what its words are judged by."""

    __slots__ = ("begin", "context", "end", "in_article", "kinds", "name", "parent", "telling")

    def __init__(self, name: str, parent: _Element | None, begin: int, kinds: tuple[str, ...]):
        self.name, self.parent, self.begin, self.end = name, parent, begin, -1
        self.in_article = name == "article" or (parent is not None and parent.in_article)
        outer = parent.context if parent else ""
        named = kinds != (name,)
        self.telling = name not in _FRAMES and (named or name in USUAL_CLUTTER)
        self.context = outer
        if self.telling:
            self.context = kinds[0]
        elif name in _BLOCKS and not outer.endswith("block"):
            self.context = f"{outer} block".strip()
        # A bare element says little itself, so what encloses it is part of its kind.
        self.kinds = () if name in _FRAMES else kinds if named else (f"{outer} {name}".strip(),)

    def close(self, end: int, words: int, linked: int) -> None:
        self.end = end
        if len(self.kinds) == 1 and "." not in self.kinds[0].rpartition(" ")[2] and 2 * linked > words:
            self.kinds = (f"{self.kinds[0]} links",)
            self.telling = True


def _kinds(name: str, more: str) -> tuple[str, ...]:
    """The name with each class, id and role, or the name alone if there are none."""
    naming = [part for values in _NAMING.findall(more or "") for part in "".join(values).lower().split()]
    return tuple(f"{name}.{'-'.join(_PART.findall(part))}" for part in naming) or (name,)


def _pieces(page: str) -> tuple[list[tuple[str, int, str, _Element | tuple[str, ...], _Element]], list[_Element]]:
    """Texts and tags in order, and the elements, outer ones first.

    A piece is (text, its words, tag name, the tag's element or kinds, innermost element around).
    """
    root = _Element("body", None, 0, ("body",))
    pieces, elements, around = [], [root], [(root, 0, 0)]
    words = linked = at = 0
    in_link = False

    def add_text(text: str) -> None:
        nonlocal words, linked
        n = len(text.split())
        words += n
        linked += n * in_link
        pieces.append((text, n, "", (), around[-1][0]))

    def close() -> _Element:
        element, words_before, linked_before = around.pop()
        element.close(len(pieces), words - words_before, linked - linked_before)
        return element

    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            add_text(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        own = _kinds(name, tag["more"])
        if name == "a":
            in_link = not tag["end"] and "href" in tag["more"].lower()
        elif name in _HOLDERS and not tag["end"]:
            own = _Element(name, around[-1][0], len(pieces), own)
            elements.append(own)
            around.append((own, words, linked))
        elif name in _HOLDERS and any(e.name == name for e, _, _ in around):
            while around[-1][0].name != name:
                close()
            own = close()
        pieces.append(("", 0, name, own, around[-1][0]))
    if at < len(page):
        add_text(page[at:])
    while around:
        close()
    return pieces, elements


def count_words(page: str) -> tuple[Counter, Counter]:
    """Words inside the article and all words, by kind of element around them."""
    inside, every = Counter(), Counter()
    for text, words, _, _, element in _pieces(page)[0]:
        if text:
            kinds, in_article = set(), element.in_article
            while element:
                kinds.update(element.kinds)
                element = element.parent
            for kind in kinds:
                every[kind] += words
                inside[kind] += words * in_article
    return inside, every


class PageWeights:
    """Share of main text by kind of element."""

    def __init__(self, shares: dict[str, float]):
        self.shares = shares

    def share(self, kinds: tuple[str, ...]) -> float:
        """The least share among the kinds, the most telling one."""
        least = 1.0
        for kind in kinds:
            known = self.shares.get(kind)
            if known is None:
                known = 0.0 if USUAL_CLUTTER.intersection(_PART.findall(kind)) else 1.0
            least = min(least, known)
        return least


def _whole(pieces: list[tuple], region: tuple[int, int]) -> tuple[int, int]:
    """The region extended to the element that encloses it, or to the article which that is a part of."""
    begin, end = region
    if begin == end:
        return region
    element = pieces[begin][-1]
    while element.end < end:
        element = element.parent
    article = element
    while article and article.name not in _ARTICLES:
        article = article.parent
    while not article and element.name in _PARTS and element.parent:
        element = element.parent
    element = article or element
    return element.begin, element.end


def extract(page: str, weights: PageWeights) -> str:
    """The main text, one line a block."""
    pieces, elements = _pieces(page)
    own = {element: weights.share(element.kinds) for element in elements}
    shares, clutter = {None: 1.0}, {None: False}
    for element in elements:
        shares[element] = min(shares[element.parent], own[element])
        clutter[element] = clutter[element.parent] or (element.telling and own[element] < 0.5)
    best, best_range, total, begin = 0.0, (0, 0), 0.0, 0
    for i, (text, words, _, tag, element) in enumerate(pieces):
        if text:
            total += words * max(shares[element], _LEAST_WORD)
        else:
            total -= _TAG_COST + _CLUTTER_COST * (1 - (own[tag] if isinstance(tag, _Element) else weights.share(tag)))
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, best_range = total, (begin, i + 1)
    blocks, block = [], []
    for i in range(*_whole(pieces, best_range)):
        text, _, name, _, element = pieces[i]
        if text:
            if not clutter[element]:
                block.append(html.unescape(text))
        elif name in _SPACING:
            block.append(" ")
        elif name not in _INLINE:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    return "\n".join(" ".join(words) for words in map(str.split, blocks) if words)


def learn_weights(pages: DataFrame, most_pages: int = LABELLED_PAGES) -> PageWeights:
    """Weights from up to ``most_pages`` pages that have an ``article`` element."""

    labelled = pages.select(F.col("html").cast("string")).where(F.col("html").rlike("(?i)<article[\\s>]"))
    inside, every = Counter(), Counter()
    for page in labelled.take(most_pages):
        for total, own in zip((inside, every), count_words(page.html), strict=True):
            total.update(own)
    return PageWeights({kind: inside[kind] / words for kind, words in every.items() if words >= 20})


def main_texts(pages: DataFrame, weights: PageWeights) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py() or "", shared.value) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        read, "page_id long, url string, text string"
    )


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_texts(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
