"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, in full to the parent and halved at each further level.  A
container's points are then discounted by its link density.  If the best one
lies in an article element, that is the article.  Otherwise the innermost element
with most of the page's text is, and every part beside or above it that is not
mostly links stays, however short.  Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
reader comments take no part, unless what looks like one of them turns out to
hold the page's largest article or, on pages without articles, most of its text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.sources.tables import load

#: Comments, tags and declarations.  As in browsers, a quote only holds a ``>`` if it opens a value, right after ``=``.
MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))|([^\s=\"'/]+)")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template svg iframe textarea title".split())
ASIDE = RAW | frozenset("head nav footer aside form button select dialog menu object canvas".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
PROSE = HEADINGS | {"p"}
#: Share of a part's characters in links up to which it is text and not a menu.
MOST_LINKED = 0.25
#: Words in class names and ids that mark page furniture.
FURNITURE = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo recommended related replies search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
#: Words that may stand beside them without changing what the element is, as in ``ad-slot`` or ``related-posts``.
BESIDE = frozenset("""area articles bar block bottom box buttons container inner left links list main outer page posts right
    section site slot thread top unit wrap wrapper""".split())
#: Furniture that can hold most of a page's text and is still not its main text.
REMARKS = frozenset("comment comments disqus replies".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())


class Node:
    """An element that can hold text, with the points and characters below it."""

    __slots__ = ("tag", "parent", "start", "points", "chars", "link_chars", "plain", "dropped", "article", "remarks")

    def __init__(self, tag: str, parent: Node | None, furniture: bool = False, remarks: bool = False):
        self.tag, self.parent, self.start, self.remarks = tag, parent, 0, remarks
        self.points, self.chars, self.link_chars, self.plain = 0.0, 0, 0, 0
        #: The outermost furniture and the outermost article around the text, itself included.
        self.dropped: Node | None = parent and parent.dropped or (self if furniture else None)
        self.article: Node | None = parent and parent.article or (self if tag in ARTICLES else None)

    def lineage(self) -> Iterator[Node]:
        node = self
        while node is not None:
            yield node
            node = node.parent

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


def attributes_of(attributes: str) -> dict[str, str]:
    return {(m[1] or m[5]).lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}


@lru_cache(4096)
def furniture_words(names: str) -> frozenset[str]:
    """The furniture words of class names and ids, from names that have no other meaning besides."""
    found: set[str] = set()
    for name in names.lower().replace("_", "-").split():
        words = set(name.split("-"))
        if words <= FURNITURE | BESIDE:
            found |= words & FURNITURE
    return frozenset(found)


def names_of(values: dict[str, str]) -> frozenset[str]:
    return furniture_words(f"{values.get('class', '')} {values.get('id', '')}")


def is_furniture(tag: str, attributes: str, within_article: bool) -> bool:
    """Whether an element starts a part of the page that is not its main text."""
    if tag in ASIDE or (tag == "header" and not within_article):
        return True
    if not attributes.strip():
        return False
    values = attributes_of(attributes)
    names = names_of(values)
    if within_article:
        names -= {"header"}
    return (bool(names) and tag not in ("html", "body", *ARTICLES) or values.get("role", "").lower() in ROLES
            or "hidden" in values or values.get("aria-hidden") == "true"
            or "display:none" in values.get("style", "").replace(" ", "").lower())


def wrongly_dropped(articles: list[Node], dropped: list[Node], total: int) -> Node | None:
    """The dropped element around the largest article, or one with most of that article's (else the page's) plain text.

    Articles among reader comments are comments themselves.
    """
    largest = max((a for a in articles if a.plain and not (a.dropped and a.dropped.remarks)), key=lambda a: a.plain, default=None)
    if largest and largest.dropped:
        return largest.dropped
    whole = largest.plain if largest else total
    return next((d for d in dropped if d.article is largest and 2 * d.plain > whole and not d.remarks
                 and (d.tag in ("form", "head") or d.tag not in ASIDE)), None)


def text_blocks_of(html: str) -> list[tuple[Node, str, int]]:
    """The page's blocks of text in order: their element, text, and characters inside links."""
    spared: set[int] = set()
    while True:
        blocks, wrong = read_page(html, spared)
        if not wrong:
            return blocks
        spared.add(wrong.start)


def read_page(html: str, spared: set[int]) -> tuple[list[tuple[Node, str, int]], Node | None]:
    """The blocks outside furniture, and an element that was wrongly taken for furniture.

    Elements that start at a ``spared`` position are never taken for it.
    """
    node = Node("html", None)
    blocks, pieces, linked, links, at, size = [], [], 0, 0, 0, len(html)
    articles, dropped, total = [], [], 0

    def inside(furniture: bool) -> Node:
        remarks = furniture and bool(names_of(attributes_of(found[3])) & REMARKS)
        new = Node(tag, node, furniture, remarks)
        if new.article is new:
            articles.append(new)
        if new.dropped is new:
            new.start = found.start()
            dropped.append(new)
        return new

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((node, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    while at < size:
        found = MARKUP.search(html, at)
        text = html[at:found.start() if found else size]
        if text and not links:
            plain = len(text.strip())
            total += plain
            for whole in {node.article, node.dropped} - {None}:
                whole.plain += plain
        if text and not node.dropped:
            pieces.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, closes = found[2].lower(), found[1] == "/"
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            links = 0 if closes else 1
        if tag in VOID and tag != "hr":
            continue
        if closes:
            if any(n.tag == tag for n in node.lineage()) and tag != "html":
                if tag in BLOCKS:
                    flush()
                while node.tag != tag:
                    node = node.parent
                node = node.parent or node
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else size
            continue
        if tag in BLOCKS or tag in ASIDE:
            flush()
            open_tags = [n.tag for n in node.lineage()]
            for ended in ("p", "li" if tag == "li" else "", "td" if tag in ("td", "th", "tr") else ""):
                # A paragraph, list item or cell without end tag ends where the next block starts.
                if ended in open_tags and not {"table", "ul", "ol"} & set(open_tags[:open_tags.index(ended)]):
                    while node.tag != ended:
                        node = node.parent
                    node = node.parent
                    open_tags = [n.tag for n in node.lineage()]
            if tag == "hr":
                continue
            node = inside(not node.dropped and found.start() not in spared
                          and is_furniture(tag, found[3], node.article is not None))
        elif not node.dropped and found.start() not in spared and is_furniture(tag, found[3], True):
            node = inside(True)
        elif node.dropped and tag == node.tag:
            node = inside(False)
    flush()
    return blocks, wrongly_dropped(articles, dropped, total)


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; an empty text if the page has none."""
    blocks = text_blocks_of(html or "")
    for node, text, linked in blocks:
        points = 1 + min(len(text) / 100, 3) + sum(text.count(c) for c in ",،、，")
        share = 1.0
        for level, above in enumerate(node.lineage()):
            above.chars += len(text)
            above.link_chars += linked
            if level or node.tag in ("div", "td", "article", "main", "section", "body"):
                above.points += points * share
                share /= 2
    held = {above for node, *_ in blocks for above in node.lineage() if above.points}
    if not held:
        return "\n\n".join(text for _, text, _ in blocks)
    best = max(held, key=Node.score)
    best = next((above for above in best.lineage() if above.tag in ARTICLES), best)
    if best.tag in ARTICLES:
        least = max(10.0, best.score() / 5)
        return "\n\n".join(text for node, text, _ in blocks if any(
            n is best or n.tag in ARTICLES and n.score() >= least for n in node.lineage()))
    plain: dict[Node, float] = defaultdict(float)
    for node, text, linked in blocks:
        for above in node.lineage():
            plain[above] += len(text) - linked
    # Of the elements with most of the text, the innermost one has the longest lineage.
    page = max(plain.values())
    container = max((n for n in plain if 2 * plain[n] > page), key=lambda n: sum(1 for _ in n.lineage()), default=best)
    around = set(container.lineage())

    def stays(node: Node, text: str, linked: int) -> bool:
        line = list(node.lineage())
        if container in line or node.tag == "h1" or linked <= MOST_LINKED * len(text) and node.tag in PROSE:
            return True
        branch = next((below for below, above in zip(line, line[1:]) if above in around and below not in around), None)
        chars, link_chars = (branch.chars, branch.link_chars) if branch else (len(text), linked)
        return link_chars <= MOST_LINKED * chars

    return "\n\n".join(text for node, text, linked in blocks if stays(node, text, linked))


def extracted_text(html: Column | str) -> Column:
    """Main text of an HTML column; NULL and empty pages give an empty text."""
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    run.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = load(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", extracted_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
