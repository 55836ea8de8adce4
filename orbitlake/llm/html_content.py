"""HTML extraction: a minimum cut separates a page's main text from its menus, notices and adverts."""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements that flow within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
SKIPPED = set("canvas head iframe option script style svg template textarea title video audio".split())
#: Likewise, but only if they are closed: one left open would take the rest of the page with it.
SKIPPED_IF_CLOSED = set("button form noscript object select".split())
#: Elements that a head may hold; any other one ends it, as its end tag may be left out.
HEAD_TAGS = set("base link meta noscript script style template title".split())
CONTENT_TAGS, BOILERPLATE_TAGS = {"article", "main"}, {"aside", "dialog", "footer", "menu", "nav"}
#: Words in a class, id or role that name a part around the article.
BOILERPLATE_WORDS = set("""ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus
 footer header login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted related remark reply replies search share sharing
 sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that begin what a part's surroundings are like ("content-with-sidebar"), or make a name say only that ("comments-open").
BESIDE, STATE = {"with", "without", "and"}, set("closed disabled enabled has is no open".split())
CONTENT_WORDS = set("article body content entry main post story text".split())
#: Weights of the classifier, in units of evidence. Names of parts outweigh how a text looks.
PART, NAMED_CONTENT, SEMANTIC, LINKS, LONG, SENTENCE = 40, 6, 12, 5, 2, 1
NEIGHBOUR, SIBLING = 1, 2


def named_words(names: str) -> set[str]:
    """The words that say what an element is, from its class, id and role."""
    found: set[str] = set()
    for name in re.sub("([a-z])([A-Z])", r"\1 \2", names.replace(" ", "\n")).lower().split("\n"):
        words = re.findall("[a-z]+", name)
        if not STATE.intersection(words):
            found.update(takewhile(lambda w: w not in BESIDE, words))
    return found


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    evidence: int
    #: Whether class, id or role alone speak against the element.
    by_name: bool = False
    skipped: bool = False
    #: Whether the page's main part lies inside; then neither a name nor a form around it counts.
    around_main: bool = False


class Blocks(HTMLParser):
    """Cuts a page into blocks: the text between two borders of block elements, with the elements around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements, self.open = [Element("", 0, 0)], [0]
        self.depth: Counter[str] = Counter()
        self.found: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.linked, self.in_link, self.skipping = 0, False, 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append((text, self.linked, self.open[-1]))
        self.text, self.linked = [], 0

    def _close(self) -> Element:
        element = self.elements[self.open.pop()]
        self.depth[element.tag] -= 1
        self.skipping -= element.tag in SKIPPED
        return element

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.depth["head"] and tag not in HEAD_TAGS:
            while self._close().tag != "head":
                pass
        if tag in INLINE:
            self.in_link = self.in_link or tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        last = self.elements[self.open[-1]].tag
        if last == "p" or last == tag == "li":
            self._close()
        if tag in VOID:
            return
        self.elements.append(self.element(tag, dict(attrs)))
        self.open.append(len(self.elements) - 1)
        self.depth[tag] += 1
        self.skipping += tag in SKIPPED

    def element(self, tag: str, attrs: dict) -> Element:
        parent, inside = self.open[-1], any(self.depth[t] for t in CONTENT_TAGS)
        names = named_words(" ".join(attrs.get(a) or "" for a in ("class", "id", "role")))
        if tag in BOILERPLATE_TAGS or tag == "header" and not inside:
            return Element(tag, parent, -PART)
        if names & BOILERPLATE_WORDS and not (inside and tag == "header") and tag not in CONTENT_TAGS | {"body", "html"}:
            return Element(tag, parent, -PART, by_name=True)
        return Element(tag, parent, SEMANTIC if tag in CONTENT_TAGS else NAMED_CONTENT if names & CONTENT_WORDS else 0)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self.end_block()
        if self.depth[tag]:
            while (closed := self._close()).tag != tag:
                pass
            closed.skipped = tag in SKIPPED_IF_CLOSED

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)
            self.linked += len(data) * self.in_link

    def blocks(self) -> list[tuple[str, int, int, int]]:
        """Text, evidence of all elements around it, linked characters and innermost element of each block that isn't skipped."""
        articles = [k for k, e in enumerate(self.elements) if e.tag == "article"]
        for k in [k for k, e in enumerate(self.elements) if e.tag == "main"] + articles * (len(articles) == 1):
            while k and not self.elements[self.elements[k].parent].around_main:
                k = self.elements[k].parent
                self.elements[k].around_main = True
        evidence, skipped = [0], [False]
        for e in self.elements[1:]:
            evidence.append(evidence[e.parent] + (0 if e.by_name and e.around_main else e.evidence))
            skipped.append(skipped[e.parent] or e.skipped and not e.around_main)
        return [(text, evidence[k], linked, k) for text, linked, k in self.found if not skipped[k]]


def costs(text: str, evidence: int, linked: int) -> tuple[int, int]:
    """What it costs to call a block boilerplate, and to call it content."""
    content = LONG * (len(text) >= 80) + SENTENCE * text.endswith((".", "!", "?", ":", "…")) + max(evidence, 0)
    return 1 + content, max(-evidence, 0) + LINKS * (2 * linked > len(text))


def minimum_cut(source: list[int], sink: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of capacities is cut.

    ``source`` and ``sink`` hold each node's capacities to the two terminals; an edge (a, b, capacity) works both ways. Each node sends what
    it can along shortest paths to nodes with demand left. Where none can be reached any more, all nodes reached stay with the source: no later flow can pass them, so no search
    enters them again.
    """
    supply, demand = ([max(a - b, 0) for a, b in zip(x, y)] for x, y in ((source, sink), (sink, source)))
    room: list[dict[int, int]] = [{} for _ in source]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    kept = [False] * len(source)
    for start in range(len(source)):
        while supply[start] and not kept[start]:
            reached, queue, end = {start: -1}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, left in room[node].items():
                    if left > 0 and other not in reached and not kept[other]:
                        reached[other] = node
                        if demand[other] > 0:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in reached:
                    kept[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(reached[path[-1]])
            flow = min(demand[end], supply[start], *(room[b][a] for a, b in zip(path, path[1:])))
            demand[end] -= flow
            supply[start] -= flow
            for a, b in zip(path, path[1:]):
                room[b][a] -= flow
                room[a][b] += flow
    return kept


def main_text(html: str | None) -> str:
    """The text of the blocks that a minimum cut leaves on the content side, in page order, joined by spaces."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = page.blocks()
    terminals = [costs(text, evidence, linked) for text, evidence, linked, _ in blocks]
    edges = [(k, k + 1, NEIGHBOUR) for k in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for k, (_, _, _, parent) in enumerate(blocks):
        if parent in last:
            edges.append((last[parent], k, SIBLING))
        last[parent] = k
    content = minimum_cut([c for c, _ in terminals], [b for _, b in terminals], edges)
    return " ".join(block[0] for block, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace ``html`` by the main ``text`` of each page, without menus, headers, footers, adverts, forms and comments.

    Character references are decoded and white space inside a block becomes one space. A page that is null, empty or without an
    article gives an empty text; a page cut short gives what it has. All other columns stay, one row per input row; a column named ``text`` is replaced.
    """
    kept = pages.select(*[c for c in pages.columns if c.lower() not in (html.lower(), text.lower())], F.col(html).alias("\0html"))

    def fn(batches):
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([main_text(x) for x in part.columns[-1].to_pylist()], pa.string())], names=[*part.schema.names[:-1], text])

    return kept.mapInArrow(fn, T.StructType([*kept.schema[:-1], T.StructField(text, T.StringType())]))
