"""Main text of web pages by the best-scoring stretch of the page.

Words count in favour of a stretch, tags against it, and a linear scan finds the
contiguous stretch with the largest sum.  The weights come from labelled pages:
a page that marks its article (``<article>`` or ``<main>``) tells which words and tags
belong to main text, and pages without such marks are read with the same weights.
Parts that name themselves as something else (menus, adverts, forms, comments)
never count and are left out, also inside the best stretch, unless they hold the marked article.

The stretch finds the article; its edges are then moved to where the article ends on the page, so that lists of
links, tables and short closing paragraphs stay: to the ends of the marked article, or without
a mark over the blocks beside the stretch in the same part of the page.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Container, Iterator
from itertools import accumulate
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 4_000  # at most so many pages, chosen by a hash, give the weights

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("aside button dialog footer form head iframe menu nav noscript object option select svg template textarea title".split())
MAIN = frozenset(["article", "main"])
# Parts of a page that may hold an article beside other things; all other blocks are pieces of a text.
BOXES = frozenset("article body center div html main section".split())
# Names in a class, id or role that say a part is not the article: one of these words, alone or with words for its place or form.
# Names such as has-sidebar or search-enabled describe a part that holds more.
_OTHER = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav[a-z]*|"
    r"newsletter|notices?|pagination|popup|promo[a-z]*|related|replies|respond|search|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)"
)
_BEFORE = r"(?:\d+|bottom|entry|global|google|header|left|main|mobile|page|post|primary|right|secondary|site|sticky|sub|top|user)"
_AFTER = (
    r"(?:\d+|area|articles|bar|block|body|bottom|box|buttons?|column|container|form|icons?|inner|items?|left|links?|list|media|message|overlay|"
    r"panel|posts?|primary|right|secondary|section|signup|slot|stories|text|thread|title|top|unit|wrap|wrapper)"
)
OTHER_PARTS = re.compile(rf"(?<!\S)(?:{_BEFORE}[_-]+)*{_OTHER}(?:[_-]+(?:{_OTHER}|{_AFTER}))*(?!\S)", re.I)
# Elements that end where the next one of their kind begins.
SIBLINGS = {n: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("tbody", "thead", "tfoot")) for n in group}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
# Elements whose inside cannot close what stands around them.
WALLS = frozenset("button caption object table td template th".split())
RAW = frozenset(["iframe", "textarea", "title"])
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<[a-zA-Z/!][^>]*\Z|([^<]+|<)""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Part(NamedTuple):
    """A tag (``text`` is None) or a run of text with the block it stands in.

    ``at`` is its place on the page and ``end`` the place after it, for a start tag after its whole element.
    """

    kind: str
    text: str | None
    block: int
    hidden: bool
    main: bool
    at: int
    end: int


def element_ends(tokens: list[re.Match[str]]) -> list[int]:
    """For each start tag the index of the first token after its element, also where HTML closes it without an end tag."""
    ends = [len(tokens)] * len(tokens)
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()  # of the open elements by name

    def innermost(names: Container[str], passed: Callable[[str], bool]) -> int | None:
        """The innermost open element among ``names``, if only elements that may be passed stand inside it."""
        for depth in range(len(opened) - 1, -1, -1) if any(count[n] for n in names) else ():
            if opened[depth][0] in names:
                return depth
            if not passed(opened[depth][0]):
                break
        return None

    def close(depth: int | None, at: int) -> None:
        if depth is not None:
            for name, k in opened[depth:]:
                ends[k] = at
                count[name] -= 1
            del opened[depth:]

    for k, m in enumerate(tokens):
        name = (m[3] or "").lower()
        if not name or opened and opened[-1][0] in RAW and not (m[2] and name == opened[-1][0]):
            continue
        in_table = name in TABLE_PARTS
        if m[2]:
            depth = innermost((name,), INLINE.__contains__ if name in INLINE else lambda n: n != "table" if in_table else n not in WALLS)
            if depth is not None:
                own = opened[depth][1]
                close(depth, k)
                ends[own] = k + 1
            continue
        if name in SIBLINGS:
            close(innermost(SIBLINGS[name], lambda n: n != "table" if in_table else n in INLINE or n in ("address", "div", "p")), k)
        if name in BLOCKS:
            close(innermost(("p", "head"), INLINE.__contains__), k)
        if name not in VOID:
            opened.append((name, k))
            count[name] += 1
    return ends


def parts(page: str) -> Iterator[Part]:
    """The tags and text runs of a page, each told apart by whether it can be main text."""
    tokens = list(_TOKEN.finditer(page))
    ends = element_ends(tokens)
    marks = {n: [k for k, m in enumerate(tokens) if not m[2] and (m[3] or "").lower() == n] for n in MAIN}
    marked = marks["main"] or marks["article"]
    block, kind, in_main, hidden_to, link = 0, "body", 0, 0, 0
    for k, m in enumerate(tokens):
        text, name, hidden = m[5], (m[3] or "").lower(), k < hidden_to
        if text:
            yield Part("a" if link else kind, text, block, hidden, in_main > 0, k, k + 1)
        elif name:
            closes = bool(m[2])
            if name in BLOCKS:
                block += 1
                kind = "body" if closes else name
            if hidden:
                continue
            if name == "a":
                link = 0 if closes else 1
            if name in MAIN:
                in_main = max(0, in_main + (-1 if closes else 1))
            elif not closes and name not in VOID and (
                name in HIDDEN or name == "header" and not in_main or name not in ("html", "body") and is_other_part(m[4])
            ):
                around = name not in HIDDEN or name == "form"  # may stand around the whole page
                if not (around and marked and k < marked[0] and marked[-1] < ends[k]):
                    hidden, hidden_to = True, ends[k]
            yield Part(name, None, block, hidden, in_main > 0, k, k + 1 if closes or name in VOID else ends[k])


def is_other_part(attributes: str) -> bool:
    return "=" in attributes and any(OTHER_PARTS.search(a or b or c) for a, b, c in _NAMED.findall(attributes))


class Weights(NamedTuple):
    """Score of a word by the element around it, and of a tag by its name."""

    words: dict[str, float]
    tags: dict[str, float]


def count_parts(page: str) -> Counter:
    """Words and tags of a page by kind, inside and outside the marked article; none without a mark."""
    found = [p for p in parts(page) if not p.hidden and p.kind in BLOCKS | INLINE]
    if not any(p.main for p in found):
        return Counter()
    out: Counter = Counter()
    for p in found:
        if p.kind not in MAIN:
            out["tag" if p.text is None else "word", p.kind, p.main] += 1 if p.text is None else len(p.text.split())
    return out


def weights(counts: Counter) -> Weights:
    """Log-odds of standing in the article; words stay positive and tags negative."""
    found: dict[str, dict[str, float]] = {"word": {}, "tag": {}}
    for what, kind in {(w, k) for w, k, _ in counts}:
        odds = log((counts[what, kind, True] + 1) / (counts[what, kind, False] + 1))
        found[what][kind] = min(3.0, max(0.3, 1 + odds / 4)) if what == "word" else min(-0.1, max(-6.0, odds - 1))
    return Weights({"a": 0.2} | found["word"], {"a": -3.0} | found["tag"])


def learn_weights(pages: DataFrame, rows: int = LABELLED_PAGES) -> Weights:
    """Weights from up to ``rows`` of the pages that mark their article."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                total += count_parts(page)
        yield pd.DataFrame([(*k, n) for k, n in total.items()], columns=["what", "kind", "main", "n"])

    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    sample = pages.select("page_id", "html").where("html IS NOT NULL").join(F.broadcast(marked), "page_id", "left_semi")
    found = sample.mapInPandas(count, "what string, kind string, main boolean, n long").groupBy("what", "kind", "main").agg(F.sum("n").alias("n"))
    return weights(Counter({(r["what"], r["kind"], r["main"]): r["n"] for r in found.collect()}))


def best_stretch(found: list[Part], weights: Weights) -> tuple[int, int]:
    """First and last part of the stretch with the largest sum; the last comes before the first if no words count.

    On a page that marks its article only marked words count.
    """
    marked = any(p.main and not p.hidden and p.text and not p.text.isspace() for p in found)
    best, first, last, total, start = 0.0, 0, -1, 0.0, 0
    for k, p in enumerate(found):
        if p.hidden:
            continue
        if total <= 0:
            total, start = 0.0, k
        if p.text is None:
            total += weights.tags.get(p.kind, -1.0)
        elif p.main or not marked:
            total += weights.words.get(p.kind, 1.0) * len(p.text.split())
        if total > best:
            best, first, last = total, start, k
    return first, last


class Piece(NamedTuple):
    """A child of a part of the page: its first and last part, and whether it has words, mostly links, or is a box."""

    first: int
    last: int
    words: bool
    links: bool
    box: bool


class Layout:
    """The parts of a page as nested elements."""

    def __init__(self, found: list[Part]):
        self.found = found
        self.places = [p.at for p in found]
        words = [len(p.text.split()) if p.text and not p.hidden else 0 for p in found]
        self.words = list(accumulate(words, initial=0))
        self.links = list(accumulate((n if p.kind == "a" else 0 for n, p in zip(words, found, strict=True)), initial=0))

    def around(self, part: int) -> list[int]:
        """The block elements that hold a part, the innermost first."""
        at = self.found[part].at
        return [k for k in range(part, -1, -1) if self.found[k].end > at and self.found[k].text is None and self.found[k].kind in BLOCKS]

    def pieces(self, start: int, end: int) -> Iterator[Piece]:
        """The children that begin at part ``start`` or later and before place ``end``."""
        while start < len(self.found) and self.found[start].at < end:
            after = bisect_left(self.places, self.found[start].end)
            words, links = (n[after] - n[start] for n in (self.words, self.links))
            yield Piece(start, after - 1, words > 0, 2 * links > words, self.found[start].text is None and self.found[start].kind in BOXES)
            start = after

    def with_headings(self, first: int, boxes: list[int], common: int) -> int:
        """``first`` moved back over headings and paragraphs, up to a menu or another part of the page.

        Outside ``common``, the part that holds the whole stretch, only headings belong to it.
        """
        for k in boxes:
            for piece in reversed(list(self.pieces(k + 1, self.found[first].at))):
                if piece.words and piece.last < first and (piece.links or piece.box or k < common and self.found[piece.first].kind not in HEADINGS):
                    return first
                if piece.words and not piece.box:
                    first = piece.first
        return first

    def with_endings(self, last: int, around: list[int]) -> int:
        """``last`` moved on to the end of its list or table and over what follows in the same part of the page.

        Directly in the page's body only text goes on with an article: links count there if more text follows them.
        """
        for k in around:
            box, page = k < 0 or self.found[k].kind in BOXES, k < 0 or self.found[k].kind in ("body", "html")
            for piece in self.pieces(last + 1, self.found[k].end if k >= 0 else self.found[-1].end):
                if box and piece.box and piece.words and (page or piece.links):
                    break
                if piece.words and not (page and piece.links):
                    last = piece.last
        return last


def whole_article(found: list[Part], first: int, last: int) -> tuple[int, int]:
    """The stretch from ``first`` to ``last`` with its edges moved to those of the article it lies in."""
    if any(p.main for p in found[first : last + 1]):
        while first and found[first].main and found[first - 1].main:
            first -= 1
        while last + 1 < len(found) and found[last].main and found[last + 1].main:
            last += 1
        return first, last
    layout = Layout(found)
    before, after = layout.around(first), layout.around(last)
    common = max((k for k in set(before) & set(after) if found[k].kind in BOXES), default=-1)
    boxes = [k for k in before if found[k].kind in BOXES]
    within = [k for k in after if k >= common]
    return layout.with_headings(first, [*boxes, -1], common), layout.with_endings(last, within if common >= 0 else [*within, -1])


def main_text(page: str | None, weights: Weights) -> str:
    """The article's blocks, joined by empty lines; an empty text if the page has none."""
    found = list(parts(page or ""))
    first, last = best_stretch(found, weights)
    if first <= last:
        first, last = whole_article(found, first, last)
    blocks: dict[int, list[str]] = {}
    for p in found[first : last + 1]:
        if not p.hidden and (p.text is not None or p.kind == "br"):
            blocks.setdefault(p.block, []).append(" " if p.text is None else p.text)
    texts = (" ".join(entities.unescape("".join(b)).split()) for b in blocks.values())
    return "\n\n".join(t for t in texts if t)


def extract_text(html: Column, weights: Weights) -> Column:
    """Column form of :func:`main_text`."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, weights))

    return extract(html)
