"""Main text of web pages, by aligning pages of the same host."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.url_filter import url_host

#: Neighbouring pages of a host that are aligned together.
ALIGNED = 48
#: Different pages that a constant text needs, and its share of those aligned.
FEWEST, CONSTANT_SHARE = 3, 0.6
#: Elements nested deeper are read as children of the last one.
DEEPEST = 100

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
ASIDE = frozenset("aside dialog footer form menu nav search".split())
#: Words in the class, id or role of elements that hold no article text.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer discussion disqus footer gdpr header masthead menu menubar modal "
    "nav navbar navigation newsletter notice pager pagination popup promo promoted recommended related replies reply "
    "respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
_VOID = frozenset(["hr"])

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button|object|video|audio)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>",
    re.S | re.I,
)
#: First words of names that tell of such a part elsewhere, as in ``has-sidebar`` or ``no-comments``.
ABOUT_OTHERS = frozenset("has have no not with without is hide show".split())
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


@dataclass(eq=False)
class Node:
    """A block of a page with its own text pieces and inner blocks, in order."""

    tag: str
    names: frozenset[str] = frozenset()
    is_aside: bool = False
    parts: list = field(default_factory=list)

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    @cached_property
    def shape(self) -> int:
        """Equal for blocks with equal labels that hold equal blocks."""
        return hash((self.tag, self.names, *[c.shape for c in self.children]))

    def text(self) -> str:
        """All text in this block but not in inner ones."""
        return " ".join(p for p in self.parts if isinstance(p, str))


def names_aside(names: list[str]) -> bool:
    """Whether a whole class, id or role names a part without article text: by its last word, as in ``site-footer``."""
    for name in names:
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if words and (words[-1] in ASIDE_NAMES or words[0] in ASIDE_NAMES) and words[0] not in ABOUT_OTHERS:
            return True
    return False


def _clean(pieces: list[str]) -> str:
    return " ".join(unescape("".join(pieces)).split())


def parse(html: str) -> Node:
    """The tree of a page's blocks; markup inside blocks is left out."""
    root = Node("page")
    path, pieces, last = [root], [], 0

    def flush() -> None:
        if pieces:
            if text := _clean(pieces):
                path[-1].parts.append(text)
            pieces.clear()

    for m in _TOKEN.finditer(html):
        pieces.append(html[last : m.start()])
        last = m.end()
        closing, tag, attributes = m[2], (m[3] or "").lower(), m[4] or ""
        if tag not in BLOCKS:
            if tag == "br" or m[1]:
                pieces.append(" ")
            continue
        flush()
        if closing:
            for i in range(len(path) - 1, 0, -1):
                if path[i].tag == tag:
                    del path[i:]
                    break
            continue
        if path[-1].tag == "p" or tag in ("li", "td", "th", "dt", "dd") and path[-1].tag == tag:
            path.pop()
        words = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
        names = frozenset(re.split(r"[^a-z]+", words)) - {""}
        in_article = any(n.tag in ("article", "main") for n in path)
        if tag in ("article", "main") and not in_article:
            for outer in path:  # what holds the article is no aside, whatever its name
                outer.is_aside = outer.is_aside and outer.tag in ASIDE
        is_aside = (
            tag in ASIDE or tag == "header" and not in_article or bool(_HIDDEN.search(attributes))
            or names_aside(words.split()) and tag not in ("html", "body", "main")
        )
        node = Node(tag, names, is_aside)
        path[-1].parts.append(node)
        if tag not in _VOID and len(path) < DEEPEST:
            path.append(node)
    pieces.append(html[last:])
    flush()
    return root


def content_root(page: Node) -> list[Node]:
    """The outermost articles of a page, else its main part, else the whole page."""
    for tag in ("article", "main"):
        found, pending = [], [page]
        while pending:
            node = pending.pop()
            if node.is_aside:
                continue
            if node.tag == tag:
                found.append(node)
            else:
                pending += reversed(node.children)
        if found:
            return found
    return [page]


def align(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the largest set of node pairs that keeps labels, order and ancestry.

    Blocks of one shape at both ends of two child lists are paired first. For the rest, a
    table is filled row by row, of which only the way back is kept, two bits a
    cell. Blocks of one shape are compared with others once.
    """
    if a.tag != b.tag or a.names != b.names:
        return []
    pairs = [(a, b)]
    x, y = a.children, b.children
    start = 0
    while start < min(len(x), len(y)) and x[start].shape == y[start].shape:
        pairs += align(x[start], y[start])
        start += 1
    x, y = x[start:], y[start:]
    while x and y and x[-1].shape == y[-1].shape:
        pairs += align(x.pop(), y.pop())
    if not (x and y):
        return pairs
    columns = {q.shape: q for q in y}
    places = np.searchsorted(sorted(columns), [q.shape for q in y])
    gains = {
        p.shape: np.array([len(align(p, columns[s])) for s in sorted(columns)])[places] for p in {p.shape: p for p in x}.values()
    }
    best = np.zeros(len(y) + 1, np.int64)
    upwards, leftwards = [], []
    for p in x:
        gain = gains[p.shape]
        row = np.maximum.accumulate(np.maximum(best, np.append(0, np.where(gain, best[:-1] + gain, 0))))
        upwards.append(np.packbits(row == best))
        leftwards.append(np.packbits(np.append(False, row[1:] == row[:-1])))
        best = row
    i, j = len(x), len(y)
    while i and j:
        byte, bit = j >> 3, 7 - (j & 7)
        if upwards[i - 1][byte] >> bit & 1:
            i -= 1
        elif leftwards[i - 1][byte] >> bit & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += align(x[i], y[j])
    return pairs


def template_nodes(pages: list[Node]) -> set[int]:
    """The ids of nodes whose text belongs to the template of these pages of one host.

    Each page is aligned with the first. A node is constant if most of
    the different pages have the same text there; varying slots are content.
    """
    first, slots, seen = pages[0], defaultdict(list), set()
    for page in pages:
        pairs = align(first, page)
        whole = tuple(b.text() for _, b in pairs)
        is_new = whole not in seen
        seen.add(whole)
        for a, b in pairs:
            if text := b.text():
                slots[id(a)].append((text, id(b), is_new))
    constant = set()
    for found in slots.values():
        text, n = Counter(t for t, _, is_new in found if is_new).most_common(1)[0]
        if n >= max(FEWEST, CONSTANT_SHARE * len(seen)):
            constant.update(i for t, i, _ in found if t == text)
    return constant


def main_text(page: Node, template: set[int]) -> str:
    """The page's article text, one paragraph per block, without its template."""

    def blocks(skipped: set[int]) -> list[str]:
        found, pending = [], list(reversed(content_root(page)))
        while pending:
            part = pending.pop()
            if isinstance(part, str):
                found.append(part)
            elif not part.is_aside:
                own = [p for p in part.parts if isinstance(p, Node) or id(part) not in skipped]
                pending += reversed(own)
        return found

    # An article that other pages repeat whole is still an article.
    return "\n\n".join(blocks(template) or blocks(set()))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of each of (``page_id``, ``url``, ``html``).

    Pages are sorted by host, so that neighbours share a template; a large host
    spreads over several tasks. Groups of ``ALIGNED`` neighbours are aligned
    with each other; a host's last few pages take part in the group before. A
    page alone on its host, or without a url, is judged by its elements only.
    Null html counts as empty. Returns ``page_id``, ``url`` and ``text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []

        def finish(rows: list[tuple]) -> pa.RecordBatch:
            trees = [parse(r[3] or "") for r in rows]
            template = template_nodes(trees) if len(trees) >= FEWEST and rows[0][0] else set()
            texts = [main_text(t, template) for t in trees]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[1] for r in rows], kind), pa.array([r[2] for r in rows], pa.string()), pa.array(texts)],
                names=["page_id", "url", "text"],
            )

        kind = pa.int64()
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and row[0] != group[0][0]:
                    yield finish(group)
                    group = []
                elif len(group) >= ALIGNED + FEWEST:
                    yield finish(group[:ALIGNED])
                    group = group[ALIGNED:]
                group.append(row)
        if group:
            yield finish(group)

    rows = pages.select(url_host("url").alias("host"), F.col("page_id").cast("long"), "url", "html")
    near = rows.repartitionByRange("host", "page_id").sortWithinPartitions("host", "page_id", "url")
    return near.mapInArrow(run, "page_id long, url string, text string")
