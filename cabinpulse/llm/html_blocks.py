"""Parse an HTML page into text blocks, each tagged with the hash of its enclosing subtree.

Boilerplate that is identifiable from markup (scripts, menus, adverts, etc.) is removed here.
Boilerplate that only shows up as repetition across a site is detected by ``find_site_templates``.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import xxhash

# Tag names grouped by their role in the page layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = frozenset("dd dt li tbody td tfoot th thead tr".split())
BLOCK_TAGS = (HEADING_TAGS | ITEM_TAGS).union(
    "address article aside blockquote body caption center details dialog div dl fieldset "
    "figcaption figure footer form header hgroup hr main menu nav ol p pre section summary table "
    "ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg "
    "template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor "
    "sponsored subscribe".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# List items and table cells shorter than this are only removed with their whole list or table.
MIN_ITEM_CHARS = 40
MAX_LINK_DENSITY = 0.7
# Minimum fraction of the page text that a heuristically detected article must contain.
MIN_ARTICLE_FRACTION = 0.4

_STATE_NAME = re.compile(r"(?:has|with|without|no|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PAGE, _MAIN, _ARTICLE = range(3)


@dataclass(slots=True)
class Block:
    """A text block, its location in the page, and the hash of the subtree it is removed with."""

    text: str
    zone: int
    is_title: bool
    subtree: int = 0
    in_article: bool = False


def extract_page_blocks(html: str) -> list[Block]:
    """Return the blocks of the page's article, or all blocks if no article is detected."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    article_blocks = _find_article(parser.blocks, parser.titled)
    for block in article_blocks:
        block.in_article = True
    return article_blocks or parser.blocks


def _find_article(
    blocks: list[Block], titled_spans: list[tuple[bool, slice]]
) -> list[Block]:
    """Return blocks from the first match of: ``article`` elements with a headline, all ``article``
    elements, the innermost element with a headline and enough of the text, or ``main``.
    """
    if matches := [
        block
        for is_article, span in titled_spans
        if is_article
        for block in blocks[span]
    ]:
        return matches
    offsets = list(accumulate((len(block.text) for block in blocks), initial=0))
    min_chars = MIN_ARTICLE_FRACTION * offsets[-1]
    article_chars = sum(len(block.text) for block in blocks if block.zone == _ARTICLE)
    if article_chars >= (min_chars if titled_spans else 1):
        return [block for block in blocks if block.zone == _ARTICLE or block.is_title]
    has_main = any(block.zone == _MAIN for block in blocks)
    main_blocks = [block for block in blocks if has_main and block.zone != _PAGE]
    for _, span in titled_spans:
        is_subsection = 1 < span.stop - span.start < len(main_blocks or blocks)
        if is_subsection and offsets[span.stop] - offsets[span.start] >= min_chars:
            return blocks[span]
    return main_blocks


@dataclass(slots=True)
class _Element:
    """An open block element. ``content`` is a running hash of its tag path and subtree."""

    tag: str
    place: int
    zone: int
    is_furniture: bool
    first_block: int
    content: xxhash.xxh3_64
    n_chars: int = 0
    has_title: bool = False
    holds_main: bool = False
    unassigned: list[Block] = field(default_factory=list)


class _BlockParser(HTMLParser):
    """Streaming parser that hashes subtrees as their elements close, without building a DOM.

    ``titled`` holds an ``(is_article, block slice)`` pair for each element that contains a
    headline, innermost first.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.titled: list[tuple[bool, slice]] = []
        self._elements = [_Element("", 0, _PAGE, False, 0, xxhash.xxh3_64())]
        self._open: list[tuple[str, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._n_silent = 0
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while self._elements[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._elements[-1].tag)
            self._end_run()
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        parent = self._elements[-1]
        attributes = dict(attrs)
        is_boilerplate = _is_boilerplate(tag, attributes, parent.zone)
        is_ignored = tag in IGNORED_TAGS or (is_boilerplate and tag not in BLOCK_TAGS)
        self._open.append((tag, is_ignored))
        self._n_open[tag] += 1
        self._n_silent += is_ignored
        if tag in BLOCK_TAGS:
            role = attributes.get("role") or tag
            zone = max(
                parent.zone, {"main": _MAIN, "article": _ARTICLE}.get(role, _PAGE)
            )
            hasher = xxhash.xxh3_64(tag.encode(), seed=parent.place)
            path_hash = hasher.intdigest()
            element = _Element(
                tag, path_hash, zone, is_boilerplate, len(self.blocks), hasher
            )
            element.has_title, element.holds_main = tag == "h1", role == "main"
            self._elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            closed_tag, was_ignored = self._open.pop()
            self._n_open[closed_tag] -= 1
            self._n_silent -= was_ignored
            if closed_tag in BLOCK_TAGS:
                self._close_element()

    def handle_data(self, data: str) -> None:
        if data and not self._n_silent:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._n_open["a"] else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a bogus comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        self._end_run()
        while len(self._elements) > 1:
            self._close_element()
        _assign_subtree_hash(self._elements[0])

    def _end_run(self) -> None:
        if not self._text:
            return
        text = " ".join("".join(self._text).split())
        link_chars = self._link_chars
        self._text, self._link_chars, element = [], 0, self._elements[-1]
        is_menu = element.zone == _PAGE and link_chars > MAX_LINK_DENSITY * len(text)
        if text and (element.tag == "h1" or not is_menu):
            self.blocks.append(Block(text, element.zone, element.tag == "h1"))
            element.unassigned.append(self.blocks[-1])
            element.content.update(text.encode() + b"\n")
            element.n_chars += len(text)

    def _close_element(self) -> None:
        element = self._elements.pop()
        parent = self._elements[-1]
        element.holds_main |= element.tag == "article" and element.has_title
        # Some sites wrap the whole page in a form or in a layout class such as "sidebar-left".
        if element.is_furniture and not element.holds_main:
            del self.blocks[element.first_block :]
            while self.titled and self.titled[-1][1].start >= element.first_block:
                self.titled.pop()
            return
        if element.has_title:
            is_article = element.zone == _ARTICLE > parent.zone
            self.titled.append(
                (is_article, slice(element.first_block, len(self.blocks)))
            )
        if element.tag in ITEM_TAGS and (
            element.n_chars < MIN_ITEM_CHARS or element.zone == _ARTICLE
        ):
            smaller, larger = sorted([parent.unassigned, element.unassigned], key=len)
            larger += smaller
            parent.unassigned = larger
        else:
            _assign_subtree_hash(element)
        if element.n_chars:
            parent.content.update(element.content.digest())
        parent.n_chars += element.n_chars
        parent.has_title |= element.has_title
        parent.holds_main |= element.holds_main


def _assign_subtree_hash(element: _Element) -> None:
    for block in element.unassigned:
        block.subtree = int.from_bytes(element.content.digest(), "big", signed=True)


def _is_boilerplate(tag: str, attributes: dict[str, str | None], zone: int) -> bool:
    # A header inside the main content holds its title; a nested article is a user comment.
    allowed = {"header"} if zone != _PAGE else set()
    if (tag in BOILERPLATE_TAGS and tag not in allowed) or (
        tag == "article" and zone == _ARTICLE
    ):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        return True
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    words = {
        word.lower()
        for name in names
        if not _STATE_NAME.match(name)
        for word in _NAME_WORD.findall(name)
    }
    # Avoid false positives: syntax highlighters use a "comment" class on code spans, and a
    # heading's id repeats its text.
    if tag in HEADING_TAGS or (tag not in BLOCK_TAGS and "comment" in words):
        return False
    return attributes.get("role") in BOILERPLATE_ROLES or bool(
        words & BOILERPLATE_KEYWORDS - allowed
    )
