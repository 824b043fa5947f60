"""Parse HTML, even if malformed, into a balanced sequence of tags and text blocks."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# The role of every page's root element.
BODY = 0

# Block containers and text block elements. All other elements are treated as inline.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements whose text is not part of the readable page content.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

# Words indicating that a name describes the surrounding layout, as in "has-sidebar".
QUALIFIERS = frozenset("has no with without".split())

# For elements with optional end tags, maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Eight digits already exceed any code point; thousands would hit Python's int conversion limit.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_LINE_BREAK = "\N{LINE SEPARATOR}"
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Its ``role`` is a hash of the tags and class or id names on its path.

    ``chars``, ``link_chars``, ``links`` and ``has_headline`` include all descendants. ``container``
    and ``landmark`` (an article or main element) refer to the nearest matching ancestor or self.
    """

    tag: str
    parent: Element | None
    role: int
    is_marked: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_headline: bool = field(init=False)
    container: Element = field(init=False, repr=False)
    landmark: Element | None = field(init=False, repr=False)

    def __post_init__(self) -> None:
        parent = self.parent
        self.has_headline = self.tag == "h1"
        self.container = (
            parent.container if parent and self.tag not in CONTAINER_TAGS else self
        )
        self.landmark = (
            self if self.tag in ("article", "main") else parent and parent.landmark
        )


class Block(NamedTuple):
    """A text block. Its ``token`` is a hash of the text and the role of its ``element``."""

    element: Element
    text: str
    token: int
    link_chars: int


class Page:
    """A parsed page: its ``elements``, text ``blocks`` and their ``tokens`` in document order.

    An element's start token is its role, and its end token is the bitwise complement. Missing end
    tags are inferred and unmatched ones ignored. ``is_marked`` flags boilerplate by tag or name.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element("body", None, BODY)]
        self.blocks: list[Block] = []
        self.tokens = [BODY]
        self._open = self.elements[0]
        self._open_tags: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._read(source)

    def _read(self, source: str) -> None:
        position, skipped_tag, depth = 0, None, 0
        for markup in _MARKUP.finditer(source):
            if not skipped_tag and markup.start() > position:
                self._text(source[position : markup.start()])
            position = markup.end()
            _, is_end, tag, attributes = markup.groups("")
            tag = tag.lower()
            is_block = tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS
            if skipped_tag:
                # A skipped element ends at its own end tag or when the enclosing block closes.
                depth += (-1 if is_end else 1) * (tag == skipped_tag or is_block)
                if depth > 0:
                    continue
                skipped_tag = None
            if is_block:
                self._end(tag) if is_end else self._start(tag, _attributes(attributes))
            elif tag == "hr" or tag == "br" and self._follows_break():
                self._flush()
            elif tag == "br":
                self._pieces.append(_LINE_BREAK)
            elif not is_end and _is_skipped(tag, attributes):
                skipped_tag, depth = tag, 1
            elif tag == "a":
                self._in_link = not is_end
                self._open.links += self._in_link
        if not skipped_tag:
            self._text(source[position:])
        while self._open:
            self._close()

    def _follows_break(self) -> bool:
        visible = (
            piece
            for piece in reversed(self._pieces)
            if piece == _LINE_BREAK or piece.strip()
        )
        return next(visible, None) == _LINE_BREAK

    def _text(self, raw: str) -> None:
        text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw))
        self._pieces.append(text)
        self._link_chars += len(text.strip()) if self._in_link else 0

    def _flush(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            element = self._open
            link_chars = min(self._link_chars, len(text))
            block = Block(element, text, _hash(text, ~element.role), link_chars)
            element.chars += len(text)
            element.link_chars += block.link_chars
            self.blocks.append(block)
            self.tokens.append(block.token)
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        while self._open.tag == "p" or self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        self._flush()
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        name = re.sub(r"\d{2,}|(?<=[-_])\d", "", names[0]) if names else ""
        role = _hash(f"{tag}.{name}", self._open.role)
        self._open = Element(
            tag, self._open, role, _has_boilerplate_marker(tag, attributes)
        )
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
        self.elements.append(self._open)
        self.tokens.append(role)

    def _end(self, tag: str) -> None:
        self._flush()
        target_depth = self._open_tags.get(tag, 0) - 1
        while self._open_tags.get(tag, 0) > target_depth >= 0:
            self._close()

    def _close(self) -> None:
        self._flush()
        closed, self._open, self._in_link = self._open, self._open.parent, False
        self.tokens.append(~closed.role)
        if self._open:
            self._open_tags[closed.tag] -= 1
            self._open.chars += closed.chars
            self._open.link_chars += closed.link_chars
            self._open.links += closed.links
            self._open.has_headline |= closed.has_headline


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh64_intdigest(text, seed % 2**64) >> 1


def _attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _is_skipped(tag: str, attributes: str) -> bool:
    if tag in VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
        return False
    return tag in SKIPPED_TAGS or _is_hidden(_attributes(attributes))


def _has_boilerplate_marker(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or not attributes:
        return tag in BOILERPLATE_TAGS
    # A heading's id is usually a slug of its text, and its class may legitimately contain "header".
    is_heading = re.fullmatch("h[1-6]", tag)
    marker_attributes = ("class", "role") if is_heading else ("class", "id", "role")
    keywords = BOILERPLATE_KEYWORDS - {"header"} if is_heading else BOILERPLATE_KEYWORDS
    names = " ".join(
        attributes.get(attribute, "") for attribute in marker_attributes
    ).split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return _is_hidden(attributes) or any(
        w & keywords and not w & QUALIFIERS for w in word_sets
    )
