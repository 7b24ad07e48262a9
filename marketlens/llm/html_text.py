"""Main text of web pages by composite text density.

Each element's density is its characters per tag, lowered by the share of its
text that lies in links.  An element's density sum adds up the densities of its
children.  The container with the highest sum lies in the article, and the lowest
density on the path from the body to it is the threshold.  All blocks of the
article around it are text, but for those that are mostly links and below the
threshold.  On a page that does not mark its article, containers beside the path
must hold a block with as many characters per tag, links left out, as some
element on the path.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read

#: A comment, declaration, tag or a run of text, in page order.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|[^<]+|<", re.S
)
ROLE = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACES = re.compile(r"\s+")

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that never belong to an article's text.
LEFT_OUT = frozenset(
    "head script style noscript iframe template svg canvas object select button textarea input form nav header footer aside menu dialog".split()
)
#: Elements that only format text inside a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Class names, ids and roles that mark what surrounds an article.
SURROUNDING = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navigation navbar breadcrumb breadcrumbs header footer sidebar complementary contentinfo cookie cookies consent notice popup modal newsletter subscribe share sharing social related recommended comment comments respond disqus form search login pagination".split()
)
#: Words that may join them in a longer name, as in ``site-footer``; any other word, as in ``related-work``, tells of content.
PARTS = frozenset(
    "site page global main primary secondary top bottom left right sticky box block bar area list links link section wrapper wrap container inner outer widget unit slot button buttons icons media signup form posts articles thread".split()
)
#: Headings and paragraphs are text whatever their names.
PLAIN = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Start tags that end an open paragraph, and the list and table parts that end their own kind.
ENDS_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table body html article section div main".split())
#: Elements that can hold an article, which has a heading and any number of blocks.
CONTAINERS = frozenset("body article main section div td table center blockquote".split())
#: Elements that a start tag can end, or that keep it from ending what lies around them.
STOPS = SCOPES | ENDS_SAME.keys() | {"p"}


#: What an element that wraps a page's article holds: a headline and paragraphs, or its main element.
HOLDS = {"h1": 1, "p": 2, "main": 3}


class Node:
    """An element with its text counts; ``parts`` holds texts and elements in page order."""

    __slots__ = ("name", "out", "parts", "parent", "stop", "chars", "links", "tags", "link_tags", "density", "total", "most", "holds")

    def __init__(self, name: str, parent: Node | None, out: bool = False):
        self.name, self.parent, self.out, self.parts = name, parent, out, []
        self.stop = self if name in STOPS or not parent else parent.stop
        self.chars = self.links = self.tags = self.link_tags = 0
        self.density = self.total = self.most = 0.0
        self.holds = HOLDS.get(name, 0)


def _surrounds(name: str, attributes: str) -> bool:
    if name in LEFT_OUT:
        return True
    if name in PLAIN or name in ("html", "body", "article", "main") or "=" not in attributes:
        return "hidden" in attributes.lower().split()
    return _named_so(attributes)


def _named_so(attributes: str) -> bool:
    names = " ".join("".join(m.groups("")) for m in ROLE.finditer(attributes)).lower().split()
    words = [{w for w in re.split(r"[^a-z]+", name) if w} for name in names]
    return any(w & SURROUNDING and w <= SURROUNDING | PARTS for w in words)


def mark(nodes: list[Node]) -> None:
    """Pass the mark of surroundings on to all they contain.

    Forms and elements marked by their attributes can also wrap the whole
    article, as in ``<div class="with-sidebar">``; these lose the mark.  So does
    an article's own header with the headline.
    """
    for x in reversed(nodes):
        if x.parent and (not x.out or x.name not in LEFT_OUT or x.name == "form"):
            x.parent.holds |= x.holds
    for x in nodes:
        if x.out and x.holds == 3 and (x.name not in LEFT_OUT or x.name == "form"):
            x.out = False
        if x.name == "header" and x.holds & 1 and x.parent.name == "article":
            x.out = False
        if x.parent and x.parent.out:
            x.out = True


def parse(page: str) -> tuple[Node, list[Node]]:
    """Element tree of a page, however broken its markup, and all its elements, parents first."""
    root = node = Node("body", None)
    nodes, at, end = [root], 0, len(page)
    articles = False
    still_open: Counter[str] = Counter()

    def close(last: Node) -> Node:
        """End the open elements up to ``last``."""
        inner = node
        while inner is not last.parent:
            still_open[inner.name] -= 1
            inner = inner.parent
        return inner

    while at < end:
        m = TOKEN.match(page, at)
        at = m.end()
        name = m[2]
        if name is None:
            text = m[0]
            if text == "<" or text[:2] not in ("<!", "<?"):
                node.parts.append(text)
            continue
        name = name.lower()
        if m[1]:
            if still_open[name] > 0:
                up = node
                while up.name != name:
                    up = up.parent
                node = close(up)
            continue
        if name in ("html", "body"):
            continue
        ends = {"p"} if name in ENDS_P else ENDS_SAME.get(name)
        if ends:
            up = node.stop
            while up is not root and up.name not in ends and up.name not in SCOPES:
                up = up.parent.stop
            if up.name in ends:
                node = close(up)
        child = Node(name, node, _surrounds(name, m[3]))
        node.parts.append(child)
        nodes.append(child)
        if name == "article" and not articles and not _named_so(m[3]):
            articles, child.holds = True, 3
        if name in RAW:
            end_tag = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            if name in ("title", "textarea", "xmp"):
                child.parts.append(page[at : end_tag.start() if end_tag else end])
            at = end_tag.end() if end_tag else end
        elif name not in VOID and not m[3].endswith("/"):
            node = child
            still_open[name] += 1
    return root, nodes


def measure(nodes: list[Node]) -> None:
    """Set every element's density, density sum and most plain characters per tag within, children before parents."""
    for x in reversed(nodes):
        if x.out:
            continue
        x.chars += sum(len(p.strip()) for p in x.parts if type(p) is str)
        if x.name == "a":
            x.links, x.link_tags = x.chars, x.link_tags + 1
        if x.parent:
            up = x.parent
            up.chars, up.links = up.chars + x.chars, up.links + x.links
            up.tags, up.link_tags = up.tags + x.tags + 1, up.link_tags + x.link_tags
    body = nodes[0]
    share = body.links / max(body.chars, 1)
    for x in reversed(nodes):
        if x.out or not x.chars:
            continue
        plain, tags = max(x.chars - x.links, 1), max(x.tags, 1)
        weight = math.log(x.chars / plain * x.links + share * x.chars + math.e)
        adjust = x.chars / max(x.links, 1) * tags / max(x.link_tags, 1)
        x.density = x.chars / tags * math.log(max(adjust, 1.0) + 1e-9, weight) if weight > 1 else x.chars / tags
        x.density = max(x.density, 0.0)
        x.most = max(x.most, (x.chars - x.links) / tags)
        if x.parent:
            x.parent.total += x.density
            x.parent.most = max(x.parent.most, x.most)


def blocks(top: Node, threshold: float, path: list[Node]) -> list[str]:
    """Texts of the blocks under an element, without surroundings and thin link lists.

    Containers beside the elements of ``path``, which leads up from the densest one, count only if they hold the
    headline or some block in them is as dense as one of these.
    """
    found, line = [], []
    least = min(((x.chars - x.links) / max(x.tags, 1) for x in path), default=0.0)
    thin = {id(y) for x in path[1:] for y in x.parts if type(y) is Node and y.name in CONTAINERS and y.most < least and not y.holds & 1}

    def flush() -> None:
        text = SPACES.sub(" ", "".join(line)).strip()
        line.clear()
        if text:
            found.append(text)

    waiting = [iter(top.parts)]
    closes = [False]
    while waiting:
        part = next(waiting[-1], None)
        if part is None:
            waiting.pop()
            if closes.pop():
                flush()
        elif type(part) is str:
            line.append(html.unescape(part))
        elif part.name in ("br", "hr"):
            flush()
        elif not part.out and id(part) not in thin and not (part.density < threshold and part.links * 2 > part.chars and part.name not in INLINE):
            block = part.name not in INLINE
            if block:
                flush()
            waiting.append(iter(part.parts))
            closes.append(block)
    flush()
    return found


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    if not page:
        return ""
    body, nodes = parse(page)
    mark(nodes)
    measure(nodes)
    top = max(nodes, key=lambda x: x.total if x.name in CONTAINERS and not x.out else -1.0)
    path = [top]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(x.density for x in path)
    for name in ("article", "main"):
        around = [x for x in path if x.name == name]
        if around:
            return "\n".join(blocks(around[-1], threshold, []))
    return "\n".join(blocks(body, threshold, path))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Reads ``page_id``, ``url`` and ``html``.  A null or empty page and one
    without an article give an empty text.  Character references are decoded,
    white space within a block becomes one space, and blocks are joined by line
    feeds.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(x.as_py()) for x in part.column(2)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        batches, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract(read(spark, folder, "pages"))
