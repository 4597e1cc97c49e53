"""Cuts a web page into text blocks, each with the part of the page it stands in."""

from __future__ import annotations

import html
import re
from itertools import takewhile

ARTICLE, OPEN, FRAME = 2, 1, 0

# Elements without readable text of the page.
_UNREAD = "script|style|noscript|template|svg|iframe|object|textarea|title|select|math"
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_UNREAD})\b[^>]*/>|<({_UNREAD})\b.*?(?:</\1\s*>|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("br img input meta link hr wbr source area col embed".split())
# Parts around an article, by element and by the words of class, id and role.
_FRAME_TAGS = frozenset("nav footer aside form menu button dialog".split())
_FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager header masthead footer cookie cookies consent gdpr notice notices alert popup modal "
    "overlay newsletter subscribe subscription signup login share sharing social related recommended comment comments respond "
    "disqus widget toolbar search complementary contentinfo".split()
)
# Places for other people's texts: an article element there is not the page's own.
_OTHERS = frozenset("comment comments respond disqus related recommended".split())
# In names like has-sidebar or comments-open these tell what a page has, not what the element is.
_HAVING = frozenset("no has with without".split())
_STATES = frozenset("open closed".split())
_LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MAIN = re.compile(r"""\b(?:role\s*=\s*["']?main\b|itemprop\s*=\s*["']?articleBody\b)""", re.I)
_WORD = re.compile(r"[a-z]+")


LOOSE, FIRM = 1, 2


def _words(names: str) -> set[str]:
    """Words of class names or ids that say what an element is."""
    out: set[str] = set()
    for name in names.lower().split():
        words = _WORD.findall(name)
        if words and words[-1] not in _STATES:
            out.update(takewhile(lambda w: w not in _HAVING, words))
    return out


def _framed(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element is part of the frame; a header inside an article holds its title.

    LOOSE if only its class or id says so: those also name the layout around
    an article. FIRM if its element or role does, or if it holds texts of others.
    """
    if tag in _FRAME_TAGS or (tag == "header" and not in_article):
        return FIRM
    if not attributes or tag in ("html", "body", "main"):
        return 0
    found = 0
    for kind, *value in _LABELS.findall(attributes):
        words = _words("".join(value))
        if tag == "article":
            words &= {"comment", "comments"}
        elif in_article:
            words.discard("header")
        if not _FRAME_WORDS.isdisjoint(words):
            found = max(found, FIRM if kind.lower() == "role" or not _OTHERS.isdisjoint(words) else LOOSE)
    return found


class _Frames:
    """The frame elements open at a point of the page, and which of all turned out to be the layout around an article."""

    def __init__(self):
        self.open: list[tuple[str, int, int]] = []
        self.firm = False
        self.outer: list[int] = []
        self.holds: list[bool] = []
        self._levels: dict[str, int] = {}
        self._places: dict[str, list[int]] = {}

    def start(self, tag: str, firm: bool) -> None:
        self._levels[tag] = self._levels.get(tag, 0) + 1
        self._places.setdefault(tag, []).append(len(self.open))
        self.outer.append(self.open[-1][2] if self.open else -1)
        self.open.append((tag, self._levels[tag], len(self.holds)))
        self.holds.append(True)
        self.firm = firm

    def inner(self, tag: str) -> None:
        self._levels[tag] = self._levels.get(tag, 0) + 1

    def ends(self, tag: str) -> bool:
        """Whether an end tag closes a frame element."""
        self._levels[tag] = self._levels.get(tag, 0) - 1
        places = self._places.get(tag)
        return bool(places) and self.open[places[-1]][1] > self._levels[tag]

    def close(self, tag: str) -> None:
        """Close the innermost frame element of this name and those inside it."""
        place = self._places[tag][-1]
        while len(self.open) > place:
            self._places[self.open.pop()[0]].pop()
        self.firm = False
        if not self.open:
            self._levels.clear()

    def has(self, tag: str) -> bool:
        return bool(self._places.get(tag))

    def dissolve(self) -> None:
        """What is open is no frame but the layout around an article."""
        for _, _, n in self.open:
            self.holds[n] = False
        self.open.clear()
        self._levels.clear()
        self._places.clear()

    def framed(self) -> list[bool]:
        """For each frame element ever opened, whether text in it belongs to the frame; a last entry is for text in none."""
        out: list[bool] = []
        for holds, outer in zip(self.holds, self.outer):
            out.append(holds or (outer >= 0 and out[outer]))
        return [*out, False]


def blocks(page: str | None) -> list[tuple[str, int]]:
    """(text, part) of every block with text, in page order.

    Character references are decoded and white space becomes single blanks.
    ``part`` is ARTICLE inside an article or main element, FRAME inside
    menus, headers, footers, side bars, notices, adverts, forms and reader
    comments, and OPEN elsewhere. An element that only its class or id puts
    in the frame is none if it has the page's article or main element in it.
    Elements left open end with the page, a paragraph with the next block.
    """
    page = page or ""
    out: list[tuple[str, int, int]] = []
    held: list[str] = []
    frames, article, nested, at = _Frames(), 0, 0, 0

    def close() -> None:
        text = "".join(held)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            out.append((text, frames.open[-1][2] if frames.open else -1, ARTICLE if article else OPEN))
        held.clear()

    for m in _TOKENS.finditer(page):
        if m.start() > at:
            held.append(page[at : m.start()])
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag, ends = tag.lower(), bool(m[2])
        if tag in _BLOCKS or tag == "button":
            close()
        elif tag == "br":
            held.append(" ")
        if frames.open and tag in _BLOCKS and frames.has("p"):
            frames.close("p")
        alone = not ends and (m[4].endswith("/") or tag in _EMPTY)
        if frames.open and not alone:
            if ends:
                if frames.ends(tag):
                    close()
                    frames.close(tag)
                    continue
            if frames.firm:
                if not ends:
                    frames.inner(tag)
                continue
        if ends:
            if tag in ("article", "main") and article:
                article -= 1
                nested -= tag == "article" and nested > 0
        elif not alone:
            part = _framed(tag, m[4], article > 0)
            if part:
                close()
                # Inside an article, a framed box with article elements holds cards of others.
                frames.start(tag, part == FIRM or nested > 0)
            elif tag in ("article", "main") or (m[4] and _MAIN.search(m[4])):
                close()
                frames.dissolve()
                article += 1
                nested += tag == "article"
            elif frames.open:
                frames.inner(tag)
    held.append(page[at:])
    close()
    framed = frames.framed()
    return [(text, FRAME if framed[n] else part) for text, n, part in out]
