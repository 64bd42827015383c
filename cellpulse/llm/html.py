"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. A linear classifier weighs length, links, punctuation,
tags and names; its log-odds are a block's capacity. Blocks that stand side by side
or under one parent are tied together. The minimum cut labels all blocks at the
least total cost, so that neighbours decide where a block by itself is in doubt.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements without text of the page's own.
SKIPPED = {"script", "style", "head", "title", "template", "noscript", "svg", "math", "iframe", "object", "canvas",
           "select", "textarea", "button", "datalist", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "input"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}  # all others end an open head
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story", "body"}
# What names of classes, ids and roles say about an element. These say it whatever else stands in the name:
TELLING = re.compile(r"comments?(list|form|area|box|section|thread)?|disqus|side(bar|nav)|(top|sub|site|foot)nav|"
                     r"nav(bar|list|menu|igation)|breadcrumbs?|cookies?|gdpr|newsletter|pagination|advert(s|isements?)?|"
                     r"masthead|complementary|contentinfo|signup")
# and these only if the rest of the name says nothing of its own:
HINTING = {"ad", "ads", "banner", "consent", "footer", "header", "login", "menu", "modal", "nav", "notice", "popup", "promo",
           "promoted", "related", "replies", "search", "share", "sharing", "social", "sponsor", "sponsored", "subscribe",
           "toolbar", "widget", "widgets"}
FILLERS = CONTENT_NAMES | {"area", "bar", "block", "bottom", "box", "buttons", "container", "global", "icons", "inner",
                           "item", "items", "left", "links", "list", "page", "posts", "primary", "right", "secondary",
                           "section", "site", "text", "top", "wrap", "wrapper"}
LAYOUT = {"has", "no", "with"}  # "with-sidebar" names what stands beside the sidebar
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "dt", "dd", "blockquote", "pre", "figcaption"}
NOTICE = re.compile(r"\u00a9|copyright|all rights reserved|\bcookies?\b", re.I)

# The classifier adds up these log-odds of a block being content.
FORM = -3.5
TAG_ODDS = {"article": 4.0, "main": 3.0, "nav": -7.0, "aside": -7.0, "footer": -7.0, "menu": -7.0, "dialog": -7.0,
            "header": -7.0, "form": FORM}  # of the nearest element that says something
NAMED_CONTENT, NAMED_OTHER, HINTED_OTHER = 2.5, -7.0, -1.5
PLAIN = 0.3       # text that nothing speaks against
PROSE = 1.0       # for each 100 characters outside links, up to 200
SENTENCE = 0.5    # ends like a sentence
HEADING = 0.5
LINKS = -4.0      # if all of it is links
NOTICED = -2.5    # speaks of rights or cookies in a few words
OUTSIDE = -3.0    # the page marks its content, and this is not in it

# A start tag of these closes an open element of the same group.
CLOSED_BY_NEXT = {x: {"p"} for x in (
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul")} | {
                  "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BESIDE, SIBLING = 0.4, 0.8  # how strongly neighbours in the page, and blocks under one parent, hold together
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Open(NamedTuple):
    """An open element, and what a block of text in it would get."""

    tag: str
    region: float   # log-odds of the nearest element that says something
    hinted: bool    # an element around it has a name that may mean boilerplate
    block: int      # number of the nearest element that isn't inline
    parent: int     # number of the one around that
    heading: bool


class _Block(NamedTuple):
    text: str
    linked: int     # characters inside links
    place: _Open


def _named(tag: str, attrs, around: float) -> float:
    """Log-odds from an element's names; 0 if they say nothing."""
    found = 0.0
    for key, value in attrs:
        if key not in ("class", "id", "role") or not value or tag in ("html", "body"):
            continue
        for name in value.split():
            parts = {x.lower() for x in _NAME.findall(name)}
            hints = parts & HINTING
            if around > 0 or parts & CONTENT_NAMES:
                hints.discard("header")  # the header of an article holds its title
            telling = {x for x in parts if TELLING.fullmatch(x)}
            if parts & LAYOUT or not parts:
                continue
            if telling | hints and parts <= telling | hints | FILLERS or telling and tag not in TEXT_TAGS | set(TAG_ODDS):
                return NAMED_OTHER
            if telling | hints:
                found = min(found, HINTED_OTHER)
            elif parts & CONTENT_NAMES and not found and tag not in TEXT_TAGS:
                found = NAMED_CONTENT
    return found


class _Blocks(HTMLParser):
    """Cuts a page into blocks of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0.0, False, 0, 0, False)]
        self.places = {}          # where in ``open`` the elements of each tag are
        self.skip, self.links, self.elements = 0, 0, 0
        self.text, self.linked, self.found = [], 0, []

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append(_Block(text, self.linked, self.open[-1]))
        self.text, self.linked = [], 0

    def entered(self, tag: str, attrs) -> _Open:
        around = self.open[-1]
        region, hinted = around.region, around.hinted
        named = _named(tag, attrs, region)
        own = TAG_ODDS.get(tag, 0.0)
        if named == NAMED_OTHER:
            region = named
        elif own > 0:
            # An article in a side column is a teaser, and one among comments is a comment.
            region, hinted = (own, False) if region > NAMED_OTHER or tag == "main" else (region, hinted)
        elif own < 0 and not (tag == "header" and region > 0):
            region = min(own, region)
        elif named == NAMED_CONTENT and region == 0:
            region = named
        hinted |= named == HINTED_OTHER
        if tag in INLINE:
            return around._replace(tag=tag, region=region, hinted=hinted)
        return _Open(tag, region, hinted, self.elements, around.block, tag in ("h1", "h2", "h3", "h4", "h5", "h6"))

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_last({"head"})
        ends = CLOSED_BY_NEXT.get(tag)
        if ends:
            self.close_last(ends, {"table", "ul", "ol", "dl", "div", "article", "section", "main"})
        self.elements += 1
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(self.entered(tag, attrs))
        self.skip += tag in SKIPPED
        self.links += tag == "a"

    def close_last(self, tags, barriers=frozenset()):
        last = lambda names: max((self.places[x][-1] for x in names if self.places.get(x)), default=0)
        k = last(tags)
        if k > last(barriers - tags):
            for left in self.open[k:]:
                self.places[left.tag].pop()
                self.skip -= left.tag in SKIPPED
                self.links -= left.tag == "a"
            del self.open[k:]

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        self.close_last({tag})

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # what stands between <![ and > is no text, whatever it says

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.close_last({"head"})
        if not self.skip:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def _odds(block: _Block, outside: bool) -> float:
    """Log-odds of a block being content, from its text and from where it stands."""
    text, place = block.text, block.place
    share = min(1.0, block.linked / len(text))
    odds = PLAIN + PROSE * min(2.0, len(text) / 100) * (1 - share) + LINKS * share + place.region
    odds += HEADING * place.heading + HINTED_OTHER * place.hinted + OUTSIDE * outside
    odds += SENTENCE * (share < 0.5 and text.rstrip("\"')\u201d\u00bb")[-1:] in {".", "!", "?", "\u2026", "\u3002"})
    return odds + NOTICED * (place.region <= 0 and len(text) < 200 and NOTICE.search(text) is not None)


def minimum_cut(keep: list[float], drop: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Labels with the least sum of costs: True costs ``drop``, False ``keep``, and a tie its weight if it is cut.

    Each node with flow left to give sends it along shortest paths to nodes that
    can still take some. Once it reaches none, all it reaches is True for good:
    no later path can lead through there, so long pages take little more than
    one short search for each block.
    """
    left = [k - d for k, d in zip(keep, drop)]
    room: list[dict[int, float]] = [{} for _ in left]
    for (a, b), w in ties.items():
        room[a][b] = room[a].get(b, 0) + w
        room[b][a] = room[b].get(a, 0) + w
    labels = [False] * len(left)

    def search(source):
        came, queue = {source: -1}, deque([source])
        while queue:
            a = queue.popleft()
            for b, w in room[a].items():
                if w > 1e-9 and b not in came and not labels[b]:
                    came[b] = a
                    if left[b] < -1e-9:
                        return b, came
                    queue.append(b)
        return None, came

    for source in range(len(left)):
        while left[source] > 1e-9 and not labels[source]:
            end, came = search(source)
            if end is None:
                for k in came:
                    labels[k] = True
                break
            path, at = [], end
            while came[at] >= 0:
                path.append((came[at], at))
                at = came[at]
            flow = min(left[source], -left[end], *[room[a][b] for a, b in path])
            left[source] -= flow
            left[end] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return labels


def main_text(html: str | None) -> str:
    """The content blocks of one page in page order, one per line; empty for null and for pages without content."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    blocks = parser.found
    ties, under = {}, {}
    for k, block in enumerate(blocks):
        if k:
            ties[k - 1, k] = BESIDE
        parent = block.place.parent
        if parent in under:
            pair = under[parent], k
            ties[pair] = ties.get(pair, 0) + SIBLING
        under[parent] = k
    if 2 * sum(len(x.text) for x in blocks if x.place.region == FORM) > sum(len(x.text) for x in blocks):
        # A form around most of the page is a frame, not a form to fill in.
        blocks = [x._replace(place=x.place._replace(region=0.0)) if x.place.region == FORM else x for x in blocks]
    marked = sum(len(x.text) for x in blocks if x.place.region > 0)
    free = sum(len(x.text) - x.linked for x in blocks if x.place.region == 0)
    odds = [_odds(x, x.place.region == 0 and 2 * marked >= free) for x in blocks]
    labels = minimum_cut([max(0.0, x) for x in odds], [max(0.0, -x) for x in odds], ties)
    return "\n".join(block.text for block, content in zip(blocks, labels) if content)


@F.arrow_udf(StringType())
def _main_text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array((main_text(x.as_py()) for x in column), pa.string())


def extract_text(pages: DataFrame, html: str | Column = "html") -> DataFrame:
    """Add text, the main text of each page, and n_chars, its characters, to every row of ``pages``.

    Null and empty pages have an empty text. Rows are independent. Columns of
    these names are replaced.
    """
    page = F.col(html) if isinstance(html, str) else html
    return pages.withColumn("text", _main_text(page)).withColumn("n_chars", F.length("text").cast("long"))
