"""Lenient HTML parsing into block elements and text blocks. Malformed markup is repaired, never rejected."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Tags grouped by layout or parsing behaviour, following the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s "
    "samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Every block tag also closes an open `p` or `head`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "p": _HEADING_TAGS,
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
          | (?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
          | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
          | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python rejects very long integer strings, so long numeric character references are truncated. This is safe because
# leading zeros are insignificant and any eight-digit value is already outside the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `block` is its nearest block-level ancestor, which is its parent in the page layout."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    block: "Element | None" = None
    is_block: bool = True
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, stored as (innermost element, text) fragments."""

    element: Element
    pieces: list[tuple[Element, str]]


@dataclass
class Page:
    """A parsed page: all elements in pre-order starting at the root, and the text blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def to_plain_text(pieces: list[str]) -> str:
    """Concatenate source text fragments, decode character references and collapse whitespace."""
    decoded = (
        unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", piece)) if "&" in piece else piece
        for piece in pieces
    )
    return " ".join("".join(decoded).split())


def parse_page(html: str) -> Page:
    """Parse a page in a single pass, skipping comments, scripts, styles and the title."""
    builder, offset = _PageBuilder(), 0
    for markup in _MARKUP_RE.finditer(html):
        if markup.start() > offset:
            builder.text(html[offset : markup.start()])
        offset = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if tag and (tag := tag.lower()) not in ("html", "body"):
            if closing_slash and tag != "br":
                builder.end(tag)
            else:
                builder.start(tag, attributes)
    builder.text(html[offset:])
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self._current = self._block = Element("body", {})
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[Element, str]] | None = None
        self.page = Page([self._current], [])

    def text(self, text: str) -> None:
        if self._pieces is not None:
            self._pieces.append((self._current, text))
        elif text.strip("\ufeff \t\n\f\r"):
            self._pieces = [(self._current, text)]
            self.page.blocks.append(Block(self._block, self._pieces))

    def start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag not in _INLINE_TAGS
        if is_block:
            self._pieces = None
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and (tag == "svg" or self._open["svg"])
        ):
            return
        while (
            is_block
            and not self._open["svg"]
            and self._block.tag in ("p", "head", *_IMPLIED_END_TAGS.get(tag, ()))
        ):
            self.end(self._block.tag)
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_RE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        self._current = Element(tag, attributes, self._current, self._block, is_block)
        self._open[tag] += 1
        self.page.elements.append(self._current)
        if is_block:
            self._block.children.append(self._current)
            self._block = self._current

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._pieces = None
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            closed = self._current
            self._open[closed.tag] -= 1
            self._current, self._block = closed.parent, closed.block
            if closed.is_block:
                self._pieces = None
