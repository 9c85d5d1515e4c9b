"""Extract the main text of web pages by minimum-cut labelling.

A page is cut into blocks of text at block-level tags. A classifier weighs each
block as content or boilerplate from its surroundings in the document tree, its
length and its share of links. Those weights are the capacities that tie a block
to the two terminals of a flow network; blocks next to each other and blocks of
one parent are tied together. The minimum cut is the labelling that agrees best
with the weights while parting as few neighbours as possible.

Pages need not be well-formed: tags may be left open, cut off or unbalanced.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerloom.llm.frames import with_arrow_columns

#: Elements whose text is never shown.
_HIDDEN = "script style noscript template iframe object svg canvas head title textarea select".split()
#: Comments, hidden elements as a whole, declarations, tags with their quoted attributes, a cut-off tag, text.
_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(_HIDDEN) + r")\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|([^<]+|<)", re.S | re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Regions that hold no article text, and those that hold the article.
_OUTSIDE = frozenset("nav footer aside form menu dialog button fieldset".split())
_INSIDE = frozenset("article main".split())
#: Words in class names, ids and roles that tell what a region is for.
_OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
_INSIDE_NAMES = frozenset("article articlebody content entry main post story".split())
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_NAME = re.compile(r"[a-z]+")
#: What only the article has; a form around one of these wraps the page. And the end of a form.
_ARTICLE_TAG, _FORM_END = re.compile(r"<(?:article|main|h1)\b", re.I), re.compile(r"</form\b", re.I)
#: Capacities: of a region's kind, of plain text of full length, and between neighbours.
REGION, PLAIN, NEXT, SIBLING = 12.0, 3.0, 1.0, 1.0
#: Capacity that counts as none.
_NONE = 1e-9


@dataclass
class Block:
    text: str
    linked: int
    region: int
    parent: int


def _region(tag: str, attributes: str, outer: int) -> int:
    """1 within an article, -1 within a region that is none of it, 0 elsewhere. What is outside stays outside."""
    if outer < 0:
        return outer
    if tag in _OUTSIDE or tag == "header" and outer == 0:
        return -1
    if tag in ("body", "html"):
        return 0
    kinds = {_kind(name) for value in _NAMES.findall(attributes) for name in value.lower().split()} if "=" in attributes else ()
    if -1 in kinds and 1 not in kinds:
        return -1
    return 1 if tag in _INSIDE or 1 in kinds else outer


def _kind(name: str) -> int:
    """1 for the name of an article's region, -1 for that of another, 0 if it tells nothing.

    In a compound the other region decides: "post-comments" are comments. Only a header may be the article's own.
    """
    words = set(_NAME.findall(name))
    outside, inside = words & _OUTSIDE_NAMES, words & _INSIDE_NAMES
    if inside:
        return -1 if outside - {"header"} else 1
    return -1 if outside else 0


def _wraps_page(html: str) -> Callable[[int], bool]:
    """Tells of a form that begins at a position whether the article lies in it."""
    articles, ends = ([m.start() for m in pattern.finditer(html)] for pattern in (_ARTICLE_TAG, _FORM_END))

    def wraps(at: int) -> bool:
        article, end = bisect_right(articles, at), bisect_right(ends, at)
        return article < len(articles) and (end == len(ends) or articles[article] < ends[end])

    return wraps


def text_blocks(html: str) -> list[Block]:
    """Blocks of visible text in page order, white space as single spaces."""
    blocks: list[Block] = []
    stack = [("", 0, 0, 0)]  # tag, region, number of the element, number of the one around it
    parts: list[str] = []
    linked = links = elements = 0
    wraps_page = _wraps_page(html)

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append(Block(text, linked, stack[-1][1], stack[-1][3]))
        parts.clear()
        linked = 0

    for match in _PIECES.finditer(html):
        _, end, tag, attributes, text = match.groups()
        if text is not None:
            parts.append(text)
            linked += len(text) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if end else 1
            continue
        close()
        if end:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if at:
                del stack[at:]
        elif tag not in _VOID:
            if stack[-1][0] == "p" or tag == "li" and stack[-1][0] == "li":
                stack.pop()
            elements += 1
            kind = "div" if tag == "form" and wraps_page(match.start()) else tag
            stack.append((tag, _region(kind, attributes, stack[-1][1]), elements, stack[-1][2]))
    close()
    return blocks


def content_weight(block: Block) -> float:
    """Above 0 for content, below for boilerplate."""
    share = min(block.linked / max(len(block.text), 1), 1.0)
    plain = PLAIN * min(len(block.text) / 200, 1.0) * (1 - 2 * share) - (PLAIN / 3 if len(block.text) < 40 else 0)
    return REGION * block.region + plain


def minimum_cut(weights: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut; positive weights tie to it, negative ones to the sink.

    Flow is sent in rounds. A round orders nodes by their distance from the
    source and fills all paths that lead away from it; few rounds are needed,
    however long the page is.
    """
    left = list(weights)
    if all(w > 0 for w in left) or all(w <= 0 for w in left):
        return [w > 0 for w in left]
    room: list[dict[int, float]] = [{} for _ in weights]
    for (a, b), capacity in edges.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    near = [list(r) for r in room]
    while True:
        far = {i: 0 for i, w in enumerate(left) if w > _NONE}
        todo, reached = deque(far), False
        while todo:
            at = todo.popleft()
            reached |= left[at] < -_NONE
            for to in near[at]:
                if to not in far and room[at][to] > _NONE:
                    far[to] = far[at] + 1
                    todo.append(to)
        if not reached:
            return [i in far for i in range(len(left))]
        tried = [0] * len(left)
        for source in [i for i, distance in far.items() if not distance]:
            _send(source, left, room, near, far, tried)


def _send(source: int, left: list[float], room: list[dict[int, float]], near: list[list[int]], far: dict[int, int],
          tried: list[int]) -> None:
    """Send what the source has left along paths of growing distance; ``tried`` counts the used-up ways of each node."""
    path = [source]
    while path and left[source] > _NONE:
        at = path[-1]
        if left[at] < -_NONE:
            steps = list(zip(path[:-1], path[1:]))
            flow = min([left[source], -left[at], *(room[a][b] for a, b in steps)])
            left[source] -= flow
            left[at] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
            path = [source]
        elif tried[at] == len(near[at]):
            path.pop()
            if path:
                tried[path[-1]] += 1
        else:
            to = near[at][tried[at]]
            if room[at][to] > _NONE and far.get(to) == far[at] + 1:
                path.append(to)
            else:
                tried[at] += 1


def main_text(html: str | None) -> str:
    """Text of the content blocks of a page, one line each; empty if there is none."""
    blocks = text_blocks(html or "")
    edges: dict[tuple[int, int], float] = {(i, i + 1): NEXT for i in range(len(blocks) - 1)}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edge = (last[block.parent], i)
            edges[edge] = edges.get(edge, 0.0) + SIBLING
        last[block.parent] = i
    kept = minimum_cut([content_weight(b) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", output: str = "main_text") -> DataFrame:
    """``pages`` with ``output``; null and empty pages give an empty text."""
    extract = lambda batch: {output: pa.array([main_text(h) for h in batch.column(html_col).to_pylist()], pa.string())}
    return with_arrow_columns(pages, html_col, [T.StructField(output, T.StringType())], extract)
