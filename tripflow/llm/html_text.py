"""Extracting the main text of web pages by a minimum cut.

A page is cut into blocks of text. Each block has a cost of being called boilerplate and a cost of
being called content, from its tags, names, links and length. Neighbours and blocks under the same
element pay for getting different labels. The cheapest labelling of the whole page is a minimum cut,
found by pushing flow from content evidence to boilerplate evidence until no path is left.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby "
                   "rp rt s samp small span strike strong sub sup time tt u var wbr "
                   # formulas, which stand inside a sentence
                   "math menclose mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup "
                   "msup mtable mtd mtext mtr munder munderover semantics annotation "
                   # nothing to see, so no break either
                   "script style template svg".split())
#: Elements that leave ``<head>`` open; any other one starts the body.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: Elements whose text no reader sees as part of the page's text.
HIDDEN = frozenset("head title script style noscript template svg annotation iframe object canvas "
                   "textarea select button datalist audio video".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog fieldset".split())
MAIN = frozenset(("article", "main"))
#: Words in class names, ids and roles of elements around an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disclaimer footer form header masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices pagination popup promo related reply replies search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those that may as well name the topic or the layout of a part of an article.
DOUBTFUL_NAMES = frozenset(
    "banner form menu notice notices related search share sharing social widget".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words that say an element lacks what its other words name, or holds it beside other things.
LAYOUT_NAMES = frozenset("has with without no layout".split())
#: Words of names such as ``entry-header``: the header of a text, not of the site.
TEXT_NAMES = frozenset("article content entry post story".split())
_NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_UNFINISHED = re.compile(r"<[A-Za-z/!?][^>]*\Z")


@dataclass
class Block:
    text: str
    words: int
    link_chars: int
    boilerplate: bool
    doubtful: bool
    main: bool
    title: bool
    parents: tuple[int, int]


class _Element:
    __slots__ = ("tag", "number", "hidden", "boilerplate", "doubtful", "main")

    def __init__(self, tag: str, number: int, hidden: bool, boilerplate: bool, doubtful: bool, main: bool):
        self.tag, self.number, self.hidden, self.main = tag, number, hidden, main
        self.boilerplate, self.doubtful = boilerplate, doubtful


def _boilerplate_names(attributes: dict) -> set[str]:
    """The listed words in an element's names, but for names that only tell how a page is laid out."""
    found = set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''} {attributes.get('role') or ''}".split():
        words = {w.lower() for w in _NAME.findall(name)}
        if not words & LAYOUT_NAMES:
            found |= (words - {"header"} if words & TEXT_NAMES else words) & BOILERPLATE_NAMES
    return found


class BlockReader(HTMLParser):
    """Collects the text blocks of a page, whether its elements are closed or not."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Element("", 0, False, False, False, False)]
        self.open_tags: Counter[str] = Counter()
        self.elements = 0
        self.parts: list[str] = []
        self.links = self.link_chars = 0

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            around = [e.number for e in self.open[-8:] if e.tag not in INLINE]
            here = self.open[-1]
            self.blocks.append(Block(
                " ".join(words), len(words), self.link_chars, here.boilerplate, here.doubtful, here.main,
                self.open_tags["h1"] > 0, (around[-1] if around else 0, around[-2] if len(around) > 1 else 0)))
        self.parts, self.link_chars = [], 0

    def close_up_to(self, tags: tuple[str, ...], within: frozenset = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless ``within`` is
        reached first."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                closed = Counter(e.tag for e in self.open[i:])
                self.links -= closed["a"]
                self.open_tags -= closed
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag not in HEAD_PARTS:
            self.close_up_to(("head",), frozenset(("noscript", "template", "title")))
        if tag not in INLINE and not self.open[-1].hidden:
            self.end_block()
            self.close_up_to(("p",), frozenset(("td", "th", "table", "li", "div", "article", "section")))
            if tag == "li":
                self.close_up_to(("li",), frozenset(("ul", "ol", "menu")))
            elif tag in ("td", "th", "tr"):
                self.close_up_to(("td", "th") if tag != "tr" else ("tr",), frozenset(("table",)))
            elif tag in ("dt", "dd"):
                self.close_up_to(("dt", "dd"), frozenset(("dl",)))
        if tag in VOID:
            return
        attributes, outer = dict(attrs), self.open[-1]
        style = (attributes.get("style") or "").replace(" ", "").lower()
        self.elements += 1
        self.links += tag == "a"
        page_header = tag == "header" and not outer.main
        named = _boilerplate_names(attributes) if attributes and tag not in ("html", "body", "main") else set()
        doubtful = False
        if outer.main:
            # An article's own header holds its title, and a heading is named after its topic.
            doubtful = bool(named & DOUBTFUL_NAMES) and tag not in HEADINGS
            named = named - DOUBTFUL_NAMES - {"header"}
        self.open_tags[tag] += 1
        # A page has one <main>; a name around it speaks of the page's layout.
        around = outer.boilerplate and tag != "main"
        self.open.append(_Element(
            tag, self.elements, outer.hidden or tag in HIDDEN or "hidden" in attributes or "display:none" in style,
            around or tag in BOILERPLATE or page_header or bool(named),
            outer.doubtful or doubtful, outer.main or tag in MAIN))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing but void elements

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and not self.open[-1].hidden:
            self.end_block()
        self.close_up_to((tag,))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)  # "<![" starts a comment in HTML, whatever follows

    def read(self, html: str) -> None:
        """Read a whole page. One that breaks off inside a tag or comment ends before it."""
        last = html.rfind("<")
        if _UNFINISHED.match(html, last):
            html = html[:last]
        self.feed(html)
        if self.rawdata.startswith("<!"):
            self.rawdata = ""
        self.close()
        self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data)


def minimum_cut(balance: list[float], edges: list[tuple[int, int, float]]) -> set[int]:
    """Nodes on the source side of a minimum cut.

    A positive ``balance`` is capacity from the source, a negative one capacity to the sink. An edge
    has its capacity in both directions. Flow goes from one node at a time along shortest paths.
    Nodes from which no path is left are cut off for good, so no part of a page is searched in vain
    twice.
    """
    room: list[dict[int, float]] = [{} for _ in balance]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    balance, cut = list(balance), set()
    for start in range(len(balance)):
        while balance[start] > 1e-9 and start not in cut:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                at = queue.popleft()
                for other, capacity in room[at].items():
                    if capacity > 1e-9 and other not in came and other not in cut:
                        came[other] = at
                        if balance[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                cut.update(came)
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(balance[start], -balance[end], *(room[a][b] for a, b in steps))
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
            balance[start] -= flow
            balance[end] += flow
    return cut


def main_text(html: str | None) -> str:
    """The blocks of the main text, one to a line, with single spaces inside."""
    reader = BlockReader()
    reader.read(html or "")
    blocks = reader.blocks
    linked = [b.link_chars / len(b.text) for b in blocks]
    # <article> and <main> count for as much as they hold of the page's text: a teaser may be one too.
    inside = sum(b.words for b in blocks if b.main and not b.boilerplate)
    outside = sum(b.words * max(0.0, 1 - link) for b, link in zip(blocks, linked) if not b.main and not b.boilerplate)
    trust = inside / (inside + outside) if inside else 0.0
    balance = []
    for b, link in zip(blocks, linked):
        # A doubtful name takes the article's bonus away, so length, links and neighbours decide.
        bonus = trust * (b.main and not b.doubtful)
        content = 0.5 + min(2.0, b.words / 20) + 4.0 * bonus
        boilerplate = (0.4 + 2.0 * link * (1 - bonus) + 0.6 * b.doubtful
                       + 12.0 * b.boilerplate + 4.0 * trust * (not b.main))
        balance.append(content - boilerplate)
    # A headline right before the article belongs to it, unless the article has its own.
    untitled = not any(b.title and b.main for b in blocks)
    edges, last = [], {}
    for i, b in enumerate(blocks):
        # Menus, sidebars and the like have clear edges, so they don't draw in what is beside them.
        kind = (b.boilerplate, b.doubtful)
        if i and kind == (blocks[i - 1].boilerplate, blocks[i - 1].doubtful):
            before = blocks[i - 1].parents
            near = 0.5 if before[0] == b.parents[0] or before[1] == b.parents[1] else 0.1
            if untitled and blocks[i - 1].title and b.main:
                near = 5.0
            edges.append((i - 1, i, near))
        place = (b.parents[1], kind)
        if place in last:
            edges.append((last[place], i, 0.25))
        last[place] = i
    content = minimum_cut(balance, edges)
    return "\n".join(b.text for i, b in enumerate(blocks) if i in content)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of ``html`` and its length ``n_chars``.

    One row for each input row. A null or empty page, or one without main text, has an empty text;
    broken markup is read as far as it goes. An empty table gives an empty one.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def html_extraction(spark, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
