"""Main text of web pages by composite text density.

A page is parsed to its block elements. Known side matter (menus, forms,
adverts, notices, comments and the like) is set aside first. Every other block
gets a density: characters per tag, adjusted for how much of it is links. The
block whose children's densities sum highest is the core of the article; of
equal ones it is the first in page order. From there the selection grows
towards the body as long as the surrounding blocks stay nearly as dense, so a
title beside the core joins it and lists of links do not. If the blocks grown
through include ``article`` elements, the outermost of them is the article.

Character references are decoded, white space in a block becomes one space, and
blocks are joined by one space in page order. Null, empty and textless pages
give an empty text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
SIDE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script search select style svg template "
    "textarea title video".split())
#: Words in a class, id or role that mark side matter.
SIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice overlay pagination popup promo related "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Share of the core's density that a block around it must have to belong to the article. Lists of links fall far below.
LEAST_SHARE = 0.25
_CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_HOLDS = frozenset("article aside body div footer form html li main nav ol section table td th ul".split())
_WHITE = re.compile(r"[\x20\x09-\x0D]+")


def _is_side(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in SIDE_TAGS or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style") or ""):
        return True
    if tag in ("html", "body", "main"):
        return False
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role")))).lower()
    names = re.sub(r"\b(has|with|no|without)[-_]+[a-z]+", " ", names)
    return not SIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", names))


class _Page(HTMLParser):
    """Blocks in page order, with their parents and the texts between block edges."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.side, self.own_tags, self.link_tags = ["html"], [-1], [False], [1], [0]
        self.texts: list[tuple[int, int, str, bool]] = []
        self.open, self.edge, self.link = [0], 0, False
        self.feed(html)
        self.close()

    def _leave(self, depth: int) -> None:
        if len(self.open) > depth:
            if any(self.tags[n] in BLOCKS for n in self.open[depth:]):
                self.edge += 1
            del self.open[depth:]
            self.link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS
        if block:
            self.edge += 1
            closes = _CLOSES.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[depth]]
                if name in closes:
                    self._leave(depth)
                elif name in _HOLDS:
                    break
        here = self.open[-1]
        if tag == "br":
            self.texts.append((here, self.edge, " ", False))
        self.own_tags[here] += not block
        self.link_tags[here] += tag == "a"
        self.link = self.link or tag == "a"
        side = _is_side(tag, dict(attrs))
        if tag not in VOID and (block or side):
            self.tags.append(tag)
            self.parent.append(here)
            self.side.append(side)
            self.own_tags.append(1)
            self.link_tags.append(0)
            self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._leave(depth)
                break

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.edge, data, self.link))


def _density(chars: int, tags: int, link_chars: int, link_tags: int, body_links: float) -> float:
    if not chars:
        return 0.0
    base = max(2.0, math.log(chars / max(1, chars - link_chars) * link_chars + body_links * chars + math.e))
    return chars / tags * max(0.0, math.log(chars / max(1, link_chars) * tags / max(1, link_tags), base))


def _article(tags: list[str], parent: list[int], density: list[float]) -> int:
    """The block that holds the article: the one of the highest density sum, grown towards the body."""
    sums = [0.0] * len(tags)
    for n in range(1, len(tags)):
        sums[parent[n]] += density[n]
    core = max(range(len(tags)), key=sums.__getitem__)
    grown = [core]
    while parent[grown[-1]] >= 0 and density[parent[grown[-1]]] >= LEAST_SHARE * density[core]:
        grown.append(parent[grown[-1]])
    return next((n for n in reversed(grown) if tags[n] == "article"), grown[-1])


def main_text(html: str) -> str:
    """Text of the page's article."""
    page = _Page(html)
    tags, parent, count = page.tags, page.parent, len(page.tags)
    holds = [t in ("article", "main") and not s for t, s in zip(tags, page.side)]
    for n in range(count - 1, 0, -1):
        holds[parent[n]] |= holds[n]
    gone, inside = [False] * count, [False] * count
    for n in range(1, count):
        up = parent[n]
        inside[n] = inside[up] or tags[n] in ("article", "main")
        outer = tags[n] == "header" and not inside[n]
        gone[n] = gone[up] or ((page.side[n] or outer) and (not holds[n] or tags[n] in SIDE_TAGS))
    chars, links = [0] * count, [0] * count
    n_tags, link_tags = list(page.own_tags), list(page.link_tags)
    for n, _, text, link in page.texts:
        size = len(_WHITE.sub("", text))
        chars[n] += size
        links[n] += size * link
    for n in range(count - 1, 0, -1):
        if not gone[n]:
            for table in (chars, links, n_tags, link_tags):
                table[parent[n]] += table[n]
    body_links = links[0] / max(1, chars[0])
    density = [0.0 if gone[n] else _density(chars[n], n_tags[n], links[n], link_tags[n], body_links) for n in range(count)]
    top = _article(tags, parent, density)
    chosen = [False] * count
    chosen[top] = True
    for n in range(top + 1, count):
        chosen[n] = chosen[parent[n]]
    blocks: dict[int, list[str]] = {}
    for n, edge, text, _ in page.texts:
        if chosen[n] and not gone[n]:
            blocks.setdefault(edge, []).append(text)
    found = (_WHITE.sub(" ", "".join(parts)).strip(" ") for parts in blocks.values())
    return " ".join(filter(None, found))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``; a column of that name is replaced."""
    pages = pages.drop("text")
    place = pages.columns.index("html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(h.as_py() or "") for h in part.column(place)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return pages.mapInArrow(extract, StructType([*pages.schema, StructField("text", StringType())]))
