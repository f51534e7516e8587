"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks.  A linear classifier scores each block from its tags,
attributes, links and length; the score is the capacity from the content terminal, or to
the boilerplate terminal.  Blocks next to each other, and blocks with the same parent,
are tied by smoothness edges that weaken with their distance in the document tree.  The
minimum cut then labels all blocks at once, so a short line between paragraphs stays and
a wordy advert among links goes.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.storage import table

# Elements that begin and end a block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements whose text is never shown as part of the page.
HIDDEN_TAGS = frozenset("head script style template noscript iframe object svg canvas math audio video select textarea button datalist".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that may follow an unclosed one of the same kind, which they end.
_ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("article aside body div dl fieldset footer form header html main nav ol section table td th ul".split())

# Weights of the classifier: above 0 speaks for content.
SECTION_WEIGHTS = {"article": 4.0, "main": 3.0, "nav": -30.0, "footer": -30.0, "aside": -30.0, "form": -30.0, "menu": -30.0, "dialog": -30.0}
HEADER_WEIGHT = -30.0  # a page's header; that of an article may hold its title
ROLE_WEIGHTS = {
    "main": 3.0, "article": 4.0, "navigation": -30.0, "banner": -30.0, "contentinfo": -30.0, "complementary": -30.0,
    "search": -30.0, "alert": -30.0, "dialog": -30.0, "menu": -30.0, "menubar": -30.0, "form": -30.0}
CONTENT_NAMES = frozenset("article articlebody body content entry main post story text".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "discussion footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice notification outbrain pagination pager "
    "paywall popup promo promotion recommended related replies reply respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription taboola tags toolbar widget widgets".split())
# What follows these in a name is what the element has, lacks or is about, not what it is.
_ABOUT = frozenset("category has have no non not tag topic with without".split())
# Such names always tell of comments. Another name says nothing certain if it has a word that is
# neither in the lists above nor about layout: a popup-store-story is a story.
_COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
_LAYOUT_NAMES = frozenset(
    "area articles bar block bottom box btn button buttons card container entries group icon inner item items left link links list message "
    "outer overlay panel posts right row section slot stories title top unit wrap wrapper".split())
NAME_WEIGHT, BOILERPLATE_WEIGHT = 2.5, -12.0
LINK_WEIGHT = -4.0  # times the share of the text that is links
OWN_LINK_WEIGHT = -2.0  # within the page's article, where sources may be listed
WORD_WEIGHT, MOST_WORDS = 0.08, 40
BASE_WEIGHT = -1.2
NEIGHBOUR, SIBLING = 1.5, 1.0  # smoothness, divided by one plus the distance in the tree
_NAME = re.compile(r"[a-z]+(?=[^a-z]|$)|[a-z]+")
_SPACE = re.compile(r"\s+")


class Element(NamedTuple):
    tag: str
    weight: float  # of this element and all around it, without boilerplate names
    named: tuple[int, ...]  # which of these elements have a boilerplate name
    depth: int
    hidden: bool
    in_article: bool
    article: int  # number of the outermost article around it, or 0
    path: tuple[int, ...]


class Block(NamedTuple):
    text: str
    linked: int  # characters in links
    element: Element
    against: int = 0  # elements around it whose names speak for boilerplate
    own: bool = False  # whether it lies in the page's article
    run: int = 0  # words of its like: elements of the same kind in the same place, on pages that mark no article


def _names(attributes: dict[str, str | None]) -> list[set[str]]:
    text = " ".join(attributes.get(k) or "" for k in ("class", "id"))
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", text).lower().split()
    return [set(takewhile(lambda w: w not in _ABOUT, _NAME.findall(name))) for name in names]


def _is_certain(name: set[str]) -> bool:
    """Whether a name with a boilerplate word can mean nothing else."""
    return bool(name & _COMMENT_NAMES) or name <= BOILERPLATE_NAMES | CONTENT_NAMES | _LAYOUT_NAMES


class _Blocks(HTMLParser):
    """Cuts a page into blocks and keeps the elements around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", BASE_WEIGHT, (), 0, False, False, 0, ())]
        self.around_main: set[int] = set()
        self.around_article: dict[int, tuple[int, ...]] = {}
        self.uncertain: set[int] = set()
        self.marked = False  # whether an article or main element was seen
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links = self.linked = self.count = 0

    def end_block(self) -> None:
        if self.parts:
            text = _SPACE.sub(" ", "".join(self.parts)).strip()
            if text:
                self.blocks.append(Block(text, self.linked, next(e for e in reversed(self.open) if e.tag in BLOCK_TAGS or not e.tag)))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.close_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self.links += 1
        around = self.open[-1]
        self.count += 1
        self.open.append(self.element(tag, dict(attrs) if attrs else {}, around))

    def element(self, tag: str, attributes: dict[str, str | None], around: Element) -> Element:
        weight = SECTION_WEIGHTS.get(tag, 0.0)
        if tag == "header" and not around.in_article:
            weight = HEADER_WEIGHT
        hidden, named, kind = around.hidden or tag in HIDDEN_TAGS, around.named, tag
        if attributes:
            role = (attributes.get("role") or "").lower()
            weight += ROLE_WEIGHTS.get(role, 0.0)
            kind = role if role in ("article", "main") else tag
            if tag not in ("html", "body") and ("class" in attributes or "id" in attributes):
                names = _names(attributes)
                against = [name for name in names if name & BOILERPLATE_NAMES]
                if against:
                    named = (*named, self.count)
                    if not any(map(_is_certain, against)):
                        self.uncertain.add(self.count)
                elif any(name & CONTENT_NAMES for name in names):
                    weight += NAME_WEIGHT
            style = (attributes.get("style") or "").replace(" ", "").lower()
            hidden = hidden or "hidden" in attributes or "display:none" in style
        path = (*around.path, self.count) if tag in BLOCK_TAGS else around.path
        article = around.article
        self.marked = self.marked or kind in ("article", "main")
        if kind == "main":
            self.around_main.update(named)
        elif kind == "article" and not article:
            article = self.count
            self.around_article[article] = around.named
        return Element(tag, around.weight + weight, named, len(path), hidden, around.in_article or tag in ("article", "main"), article, path)

    def close_implied(self, tag: str) -> None:
        """A block ends an open paragraph or heading; list items and cells end their like."""
        ends = _ENDS_SAME.get(tag, set())
        for i in range(len(self.open) - 1, 0, -1):
            inner = self.open[i].tag
            if inner == "p" or inner in ends:
                self.leave(i)
                return
            if inner in _CONTAINERS or inner in HIDDEN_TAGS:
                if inner == "head" and tag != "head":
                    self.leave(i)
                return

    def leave(self, i: int) -> None:
        self.links -= sum(e.tag == "a" for e in self.open[i:])
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.leave(i)
                return
            if tag not in BLOCK_TAGS and self.open[i].tag in _CONTAINERS:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def own_article(self) -> int:
        """Number of the page's article, or 0.

        It is the longest one, unless more text stands outside of articles with nothing
        against it: then the articles are teasers or comments.
        """
        plain = dict.fromkeys(self.around_article, 0)
        outside = 0
        for block in self.blocks:
            if block.element.article:
                plain[block.element.article] += len(block.text) - block.linked
            elif not block.element.named and block.element.weight >= BASE_WEIGHT:
                outside += len(block.text) - block.linked
        longest = max(plain, key=plain.__getitem__, default=0)
        return longest if longest and plain[longest] > outside else 0

    def around_content(self, article: int) -> set[int]:
        """Elements around the page's main part or its article, whose names then say nothing of it.

        An uncertain name says nothing either if its element has more text than all that has nothing against it.
        """
        around = self.around_main.union(self.around_article.get(article, ()))
        if self.uncertain - around:
            clean, within = 0, dict.fromkeys(self.uncertain - around, 0)
            for block in self.blocks:
                named = [i for i in block.element.named if i not in around]
                if block.element.weight >= BASE_WEIGHT and all(i in within for i in named):
                    plain = len(block.text) - block.linked
                    clean += 0 if named else plain
                    for i in named:
                        within[i] += plain
            around.update(i for i, plain in within.items() if plain > clean)
        return around


def _like(element: Element) -> tuple[str, tuple[int, ...]]:
    """Kind and place of an element; headings are of a kind with the paragraphs below them."""
    return "p" if element.tag in _HEADINGS else element.tag, element.path[:-1]


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    article = parser.own_article()
    around = parser.around_content(article)
    runs: Counter[tuple] = Counter()
    if not parser.marked:
        for text, linked, element, *_ in parser.blocks:
            runs[_like(element)] += 0 if linked else text.count(" ") + 1
    return [
        b._replace(
            against=sum(i not in around for i in b.element.named), own=article > 0 and b.element.article == article,
            run=0 if b.linked else runs[_like(b.element)])
        for b in parser.blocks]


def block_score(block: Block) -> float:
    """How much the classifier takes a block for content; below 0 for boilerplate."""
    words = min(max(block.text.count(" ") + 1, block.run), MOST_WORDS)
    links = (OWN_LINK_WEIGHT if block.own else LINK_WEIGHT) * min(1.0, block.linked / len(block.text))
    return block.element.weight + BOILERPLATE_WEIGHT * block.against + WORD_WEIGHT * words + links


def _distance(a: Element, b: Element) -> int:
    shared = 0
    for x, y in zip(a.path, b.path):
        if x != y:
            break
        shared += 1
    return a.depth + b.depth - 2 * shared


def smoothness(blocks: list[Block]) -> list[dict[int, float]]:
    """Capacities between blocks: to the next one, and to the next with the same parent."""
    ties: list[dict[int, float]] = [{} for _ in blocks]

    def tie(i: int, j: int, capacity: float) -> None:
        ties[i][j] = ties[j][i] = ties[i].get(j, 0.0) + capacity

    last: dict[tuple[int, ...], int] = {}
    for j, block in enumerate(blocks):
        if j:
            tie(j - 1, j, NEIGHBOUR / (1 + _distance(blocks[j - 1].element, block.element)))
        parent = block.element.path[:-1]
        if parent in last:
            tie(last[parent], j, SIBLING / 3)
        last[parent] = j
    return ties


def minimum_cut(scores: list[float], ties: list[dict[int, float]]) -> list[bool]:
    """Which nodes stay with the source, for terminal capacities ``scores`` and undirected ``ties``.

    A node above 0 has its score from the source, one below 0 has it to the sink.  Flow
    goes along shortest paths, searched from each node that still takes some.  Where a
    search finds no source, none can reach the nodes it saw later either, so no other
    search enters them.
    """
    room, flow = list(scores), [dict(t) for t in ties]
    cut_off: set[int] = set()
    for sink in (i for i, s in enumerate(scores) if s < 0):
        while room[sink] < -1e-9 and sink not in cut_off:
            onward, queue, source = {sink: sink}, deque([sink]), None
            while queue and source is None:
                at = queue.popleft()
                for i in flow[at]:
                    if i not in onward and i not in cut_off and flow[i][at] > 1e-9:
                        onward[i] = at
                        if room[i] > 1e-9:
                            source = i
                            break
                        queue.append(i)
            if source is None:
                cut_off.update(onward)
                break
            path = [source]
            while path[-1] != sink:
                path.append(onward[path[-1]])
            amount = min(room[source], -room[sink], *(flow[a][b] for a, b in zip(path, path[1:])))
            room[source] -= amount
            room[sink] += amount
            for a, b in zip(path, path[1:]):
                flow[a][b] -= amount
                flow[b][a] += amount
    # Content is what the source still reaches.
    reached = [r > 1e-9 for r in room]
    queue = deque(i for i, r in enumerate(reached) if r)
    while queue:
        at = queue.popleft()
        for i, capacity in flow[at].items():
            if capacity > 1e-9 and not reached[i]:
                reached[i] = True
                queue.append(i)
    return reached


def main_text(html: str | None) -> str:
    """The blocks of a page that are content, in page order, one on a line."""
    blocks = page_blocks(html or "")
    kept = minimum_cut([block_score(b) for b in blocks], smoothness(blocks))
    return "\n".join(b.text for b, content in zip(blocks, kept) if content)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each page of ``page_id, url, html``; a null or empty html gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [main_text(html.as_py()) for html in part["html"]]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(table(spark, base, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
