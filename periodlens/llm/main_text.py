"""The main text of web pages, found by scoring the page's tree.

A page is read into a tree of elements and a list of text blocks. Every block
gives points for its length and commas to the containers above it, less with
each level; a container's points are discounted by the share of its text that
stands in links. If the best container is an article element, it is kept with
those of its siblings that read like text too; on other pages everything around
it is kept as well, however short, unless most of it is links. Menus, page
headers, footers, sidebars, notices, adverts, forms and reader comments are
recognised by their tags, roles and class names and never take part. A wrapper
around the page's text isn't one of them, whatever its class names say.

Defined results: a NULL or empty page, and one without readable text, gives an
empty text. Tags that aren't closed end where a browser would end them. Rows
are read one by one, so repeated rows and keys get equal results. Columns of
the input other than the named ones are never read.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlens.llm.tables import read_table, with_fields

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|button|math|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LAYOUT_NOTE = re.compile(r"\b(?:has|with|no)[-_]\w+", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEAVES = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th tr tbody thead tfoot table ul ol dl pre blockquote figure figcaption"
    " address summary caption".split()
)
CONTAINERS = frozenset(
    "html head body main article section div header footer nav aside form fieldset details dialog center".split()
)
#: An element of the first kind ends where one of the second kind begins, unless one of the third stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
UNWANTED_TAGS = frozenset("head nav footer aside form dialog menu".split())
UNWANTED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
UNWANTED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion sidebar"
    " menu nav navbar navigation breadcrumb breadcrumbs footer header masthead cookie cookies consent gdpr notice"
    " notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social"
    " related recommended comment comments commentlist disqus replies respond widget toolbar pagination pager"
    " copyright disclaimer".split()
)


def unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the page's own text."""
    if tag in UNWANTED_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if values.get("role", "").lower() in UNWANTED_ROLES:
        return True
    names = LAYOUT_NOTE.sub("", f"{values.get('class', '')} {values.get('id', '')}")
    found = UNWANTED_NAMES.intersection(part.lower() for part in NAME_PARTS.findall(names))
    return bool(found - {"header"} if in_article else found)


class Page:
    """Elements (parent, tag, whether unwanted) and text blocks of a page."""

    def __init__(self, source: str):
        self.parent, self.tag, self.out, self.article = [-1], ["html"], [False], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.doubtful: set[int] = set()  # containers with unwanted names, which may be wrappers
        self.open, self.pieces, self.linked = [0], [], 0
        at = 0
        for mark in MARKUP.finditer(source):
            self.text(source[at : mark.start()])
            at = mark.end()
            if tag := mark[3]:
                (self.end if mark[2] else self.start)(tag.lower(), mark[4])
            elif mark[1]:
                self.pieces.append(" ")
        self.text(source[at:])
        self.close_block()

    def text(self, raw: str) -> None:
        if raw and not self.out[self.open[-1]]:
            raw = html.unescape(raw) if "&" in raw else raw
            self.pieces.append(raw)
            if "a" in (self.tag[e] for e in self.open[-3:]):
                self.linked += len(raw.strip())

    def close_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                block = next(e for e in reversed(self.open) if self.tag[e] in LEAVES or self.tag[e] in CONTAINERS)
                self.blocks.append((block, text, min(self.linked, len(text))))
            self.pieces, self.linked = [], 0

    def pop_to(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        """End the innermost open element of ``tags`` that no element of ``within`` shields."""
        for i in range(len(self.open) - 1, 0, -1):
            if (tag := self.tag[self.open[i]]) in tags:
                del self.open[i:]
                return
            if tag in within:
                return

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in LEAVES or tag in CONTAINERS
        if is_block or tag == "hr":
            self.close_block()
            self.pop_to({"p"}, CONTAINERS | {"td", "th", "li"})
            if tag in ENDS:
                self.pop_to(*ENDS[tag])
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID or tag == "html":
            return
        above = self.open[-1]
        self.parent.append(above)
        self.tag.append(tag)
        out = unwanted(tag, attributes, self.article[above])
        if out and tag in CONTAINERS - UNWANTED_TAGS - {"header"}:
            self.doubtful.add(len(self.tag) - 1)
            out = False
        self.out.append(self.out[above] or out)
        self.article.append(self.article[above] or tag == "article")
        self.open.append(len(self.tag) - 1)

    def end(self, tag: str, _: str) -> None:
        if tag in LEAVES or tag in CONTAINERS:
            self.close_block()
            self.pop_to({tag}, frozenset())
        else:
            self.pop_to({tag}, LEAVES | CONTAINERS)

    def container(self, element: int) -> int:
        while self.tag[element] not in CONTAINERS:
            element = self.parent[element]
        return element

    def above(self, element: int) -> Iterator[int]:
        """The element and all that hold it."""
        while element >= 0:
            yield element
            element = self.parent[element]


def wanted_blocks(page: Page) -> list[tuple[int, str, int]]:
    """The page's blocks without those in containers with unwanted names.

    Such a container is a wrapper, and stays, if it holds most of the text and a
    main heading; on a page without one, if hardly any text is left outside."""
    if not page.doubtful:
        return page.blocks
    holders = [page.doubtful.intersection(page.above(element)) for element, *_ in page.blocks]
    length: Counter[int] = Counter()
    total = outside = 0
    for (_, text, _), inside in zip(page.blocks, holders, strict=True):
        total += len(text)
        outside += 0 if inside else len(text)
        for holder in inside:
            length[holder] += len(text)
    headings = [inside for (element, *_), inside in zip(page.blocks, holders, strict=True) if page.tag[element] == "h1"]
    titled = set().union(*headings)
    wrappers = {e for e, n in length.items() if 2 * n > total and (e in titled if headings else 10 * outside < total)}
    return [block for block, inside in zip(page.blocks, holders, strict=True) if inside <= wrappers]


def main_blocks(source: str | None) -> list[str]:
    """The text blocks of the page's main text, in page order."""
    page = Page(source or "")
    blocks = wanted_blocks(page)
    if not blocks:
        return []
    points: dict[int, float] = {}
    length: dict[int, int] = {}
    linked: dict[int, int] = {}
    for element, text, in_links in blocks:
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        for level, holder in enumerate(page.above(page.container(element))):
            points[holder] = points.get(holder, 0) + worth / (1, 2, 6, 9, 12)[min(level, 4)]
            length[holder] = length.get(holder, 0) + len(text)
            linked[holder] = linked.get(holder, 0) + in_links
    score = {e: p * (1 - linked[e] / length[e]) for e, p in points.items()}
    best = max(sorted(score), key=score.__getitem__)
    best = next((e for e in page.above(best) if page.tag[e] == "article"), best)

    around = {*page.above(best)}
    is_article = page.tag[best] == "article"

    def is_kept(element: int, in_links: int, text: str) -> bool:
        beside = None  # the part of the page that holds the element, but not the best container
        while element not in around:
            beside, element = element, page.parent[element]
        if element == best:
            return True
        if is_article and element != page.parent[best]:
            return False
        if beside not in length or page.tag[beside] in LEAVES:
            return 2 * in_links < len(text)
        if page.tag[beside] == "article":
            return False
        return score[beside] >= 0.2 * score[best] if is_article else 2 * linked[beside] < length[beside]

    return [text for element, text, in_links in blocks if is_kept(element, in_links, text)]


def extract_main_text(pages: DataFrame, source: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text``, the main text with a line for each block."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(main_blocks(page.as_py())) for page in batch.column(len(keep))]
            columns = [*batch.columns[: len(keep)], pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "text"])

    rows = pages.select(*keep, F.col(source).alias("source page"))
    return rows.mapInArrow(extract, with_fields(rows, len(keep), "text string"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
