"""Main text of web pages by a tree-structured graphical model over the DOM.

Every block of a page is content or not.  Its own features (tag, cue words in its
class, id or role, length of its text) speak for one or the other, and so does its
parent: content mostly holds content.  Links, emphasis and the like belong to the text
of the block around them, and list items to their list.  Several links and nothing else
are a menu, except in an article, where they may be its sources.  Messages passed from the leaves to the root and
back (sum-product) give each block's exact marginal under both, and the text of the
blocks that are likely content is the page's main text.

The model is trained from pages that label themselves with <article> or <main>: what
lies inside is content, except for menus, adverts, forms, comments and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.corpus import corpus_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg iframe".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# A new element of these closes the open elements of the same group within its container.
CLOSES = {
    **dict.fromkeys("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                    "nav ol p pre section table ul".split(), ("p",)),
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}
CONTAINERS = frozenset("article aside body div dl footer form header main nav ol section table td ul".split())
MAIN_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset("aside button footer form head header iframe input nav noscript option script select style svg template textarea title".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
LIST_ITEMS = frozenset(("li", "dt", "dd"))
# They only group others: without cue words, an empty one says nothing.
NEUTRAL = frozenset("body dd div dl dt html li ol section span table tbody td tfoot th thead tr ul".split())
# Words in a class, id or role that mark what is around an article, not in it.
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "footer header login menu nav navbar navigation newsletter notice pagination popup promo promoted related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
MAIN_WORDS = frozenset("article body content entry main post story text".split())
# Limits of what one feature may say: much for the tags and words above, which mean their
# place on a page, little for all others, which merely tend to stand there.
CLEAR_ODDS, VAGUE_ODDS = 1000.0, 4.0

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
_LINK = re.compile(r"\bhref\s*=", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    parent: int
    words: frozenset[str] = frozenset()
    in_article: bool = False
    text_length: int = 0
    links: int = 0
    link_length: int = 0


@dataclass
class Page:
    """Elements that are judged, in page order, and the text runs as (element, line number, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1)])
    runs: list[tuple[int, int, str]] = field(default_factory=list)


def _belongs_to_parent(tag: str, words: frozenset[str], parent_tag: str) -> bool:
    """Whether an element is part of the text around it instead of a block of its own."""
    if tag in INLINE:  # an advert or a share button may be inline, but not amid a paragraph
        return parent_tag not in CONTAINERS or not words & OTHER_WORDS
    return tag in LIST_ITEMS and not words & (OTHER_WORDS | MAIN_WORDS)


def parse_page(html: str | None) -> Page:
    """The element tree of a page, however broken: unclosed, crossed and cut-off tags are fine."""
    page, line, at = Page(), 0, 0
    stack = [("html", 0, False)]  # open tags, the element that gets their text, whether it is a link's
    is_open: Counter[str] = Counter()  # how many tags of a name are in the stack
    html = html or ""

    def close(depth: int) -> None:
        is_open.subtract(name for name, *_ in stack[depth:])
        del stack[depth:]

    def add_text(end: int) -> None:
        if at < end:
            text = unescape(html[at:end])
            _, owner, in_link = stack[-1]
            page.runs.append((owner, line, text))
            page.elements[owner].text_length += len(text.strip())
            page.elements[owner].link_length += len(text.strip()) * in_link

    while m := _MARKUP.search(html, at):
        add_text(m.start())
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        line += tag not in INLINE
        if m[1]:
            if is_open[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == tag))
            continue
        closes = CLOSES.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1) if any(is_open[name] for name in closes) else ():
            open_tag = stack[depth][0]
            if open_tag in closes:
                close(depth)
            elif open_tag in CONTAINERS:
                break
        parent_tag, owner, in_link = stack[-1]
        if tag == "br":
            page.runs.append((owner, line, " "))
        names = " ".join(next(filter(None, found), "") for found in _NAMES.findall(m[3])) if m[3] else ""
        words = frozenset(w.lower() for w in _WORDS.findall(names))
        if not _belongs_to_parent(tag, words, parent_tag):
            other = tag in OTHER_TAGS or words & OTHER_WORDS
            main = tag in MAIN_TAGS or words & MAIN_WORDS or page.elements[owner].in_article
            page.elements.append(Element(tag, owner, words, bool(main and not other)))
            owner = len(page.elements) - 1
        link = tag == "a" and bool(_LINK.search(m[3]))
        page.elements[owner].links += link
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}", re.I).search(html, at)
            at = end.start() if end else len(html)
        if tag not in VOID:
            stack.append((tag, owner, link or (in_link and tag in INLINE)))
            is_open[tag] += 1
    add_text(len(html))
    return page


def features(element: Element) -> tuple[str, ...]:
    """What an element shows of itself; a short text says nothing, as menus and list items both have one."""
    length = "none" if not element.text_length else "short" if element.text_length < 80 else "long"
    if element.links > 1 and 5 * element.link_length >= 4 * element.text_length and not element.in_article:
        length = "links"
    words = [name for name, cues in (("other", OTHER_WORDS), ("main", MAIN_WORDS)) if element.words & cues]
    own = () if length == "short" else (f"text {length}",)
    if element.tag in NEUTRAL and not words:
        return own if length != "none" else ()
    own += (f"words {' '.join(words)}",)
    return own if element.tag in NEUTRAL else (*own, f"tag {'heading' if element.tag in HEADINGS else element.tag[:16]}")


def own_labels(page: Page) -> list[bool] | None:
    """Labels of a page that marks its main text by itself; None for other pages."""
    if not any(e.tag in MAIN_TAGS for e in page.elements):
        return None
    labels: list[bool] = []
    for e in page.elements:
        inside = e.tag in MAIN_TAGS or (e.parent >= 0 and labels[e.parent])
        labels.append(inside and e.tag not in OTHER_TAGS and not e.words & OTHER_WORDS)
    return labels


@dataclass(frozen=True)
class ContentModel:
    """Odds of content per feature, and how often a child is content by its parent's state."""

    odds: dict[str, float]
    child_of_content: float
    child_of_other: float

    def marginals(self, page: Page) -> list[float]:
        """Odds of each element being content, given the whole page."""
        elements, (a, b) = page.elements, (self.child_of_content, self.child_of_other)
        belief = []
        for e in elements:
            odds = 1.0
            for f in features(e):
                odds *= self.odds.get(f, 1.0)
            belief.append(odds)
        up = [1.0] * len(elements)
        bound = 1e100
        for i in range(len(elements) - 1, 0, -1):  # children come after their parents
            o = belief[i] = min(max(belief[i], 1 / bound), bound)
            if elements[i].tag in INLINE:
                continue  # it says nothing about the block around it
            up[i] = (o * a + 1 - a) / (o * b + 1 - b)
            belief[elements[i].parent] *= up[i]
            belief[elements[i].parent] = min(max(belief[elements[i].parent], 1 / bound), bound)
        for i in range(1, len(elements)):
            o = belief[elements[i].parent] / up[i]  # the parent without what this child told it
            belief[i] = min(max(belief[i] * (o * a + b) / (o * (1 - a) + 1 - b), 1 / bound), bound)
        return belief


def train_model(pages: DataFrame, html_col: str = "html") -> ContentModel:
    """Count features and parent-child pairs on every page that labels itself.

    The driver gets one row per tag and state.  Without such pages the cue lists alone decide.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen: Counter = Counter()
            for html in rows["html"]:
                page = parse_page(html)
                labels = own_labels(page)
                if labels:
                    for e, label in zip(page.elements, labels):
                        seen.update((f, label) for f in features(e))
                        if e.parent >= 0:
                            seen[f"below {labels[e.parent]}", label] += 1
            yield pd.DataFrame([(f, label, n) for (f, label), n in seen.items()], columns=["feature", "label", "n"])

    counted = pages.select(F.col(html_col).alias("html")).mapInPandas(count, "feature string, label boolean, n long")
    totals = counted.groupBy("feature").agg(
        F.sum(F.when(F.col("label"), F.col("n")).otherwise(0)).alias("content"), F.sum("n").alias("n")
    )
    known = {r.feature: (r.content, r.n - r.content) for r in totals.orderBy(F.desc("n"), "feature").limit(5_000).collect()}
    seeds = {f"tag {t}": (9, 1) for t in MAIN_TAGS} | {f"tag {t}": (1, 9) for t in OTHER_TAGS}
    seeds |= {"words other": (1, 9), "words main other": (1, 9), "words other main": (1, 9), "words main": (19, 1), "text links": (1, 19)}
    sums = [1 + sum(v[k] for f, v in known.items() if f.startswith("tag ")) for k in (0, 1)]
    odds = {}
    for f in known.keys() | seeds.keys():
        content, other = (k + s for k, s in zip(known.get(f, (0, 0)), seeds.get(f, (0.5, 0.5))))
        limit = CLEAR_ODDS if f in seeds else VAGUE_ODDS
        ratio = content / other * (sums[1] / sums[0] if f in known else 1.0)
        odds[f] = min(max(ratio, 1 / limit), limit)

    def share(state: bool, start: tuple[int, int]) -> float:
        content, other = known.get(f"below {state}", (0, 0))
        # never near certain, or one comment box would speak against the article around it
        return min(max((content + start[0]) / (content + other + sum(start)), 0.05), 0.9)

    return ContentModel(odds, share(True, (19, 1)), share(False, (1, 19)))


def main_text(html: str | None, model: ContentModel) -> str:
    """The page's content, one line per block; empty if there is none."""
    page = parse_page(html)
    marginals = model.marginals(page)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.runs:
        if marginals[element] > 1:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, model: ContentModel, html_col: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``out``; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, model) for h in html], dtype=object)

    return pages.withColumn(out, extract(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_text(pages, train_model(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
