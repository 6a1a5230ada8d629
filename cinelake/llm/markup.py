"""Parse a web page into hashed element subtrees and text blocks. Malformed HTML is parsed on a best-effort basis."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies search share sidebar social sponsor sponsored subscribe".split()
)
# Class names that describe a layout, a topic or a state, such as "has-sidebar", "tag-cookies" and "comments-open".
_MODIFIER_CLASS = re.compile(
    r"(category|has|no|tag|with|without)-.*|.*-(closed|disabled|enabled|free|open)"
)

_TOKEN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/<>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# No code point needs this many digits, and the longest references exceed Python's integer conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the state inherited from its ancestors.

    Attributes:
        block: The nearest block-level ancestor.
        furniture: The nearest enclosing element marked as boilerplate, which may be the element itself.
        subtree: Hash of its tag and all nested tags and text, ignoring attributes. Set when the element is closed.
    """

    tag: str
    block: "Element | None" = None
    furniture: "Element | None" = None
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False
    parts: list[str] = field(default_factory=list)
    subtree: int | None = None


class Block(NamedTuple):
    """A span of text between block-level tags. ``linked`` is the number of its characters inside links."""

    element: Element
    text: str
    linked: int


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _tokenize(html: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield ``(preceding_text, tag, is_end_tag, attributes)`` for each tag."""
    pos = 0
    while token := _TOKEN.search(html, pos):
        text, (slash, tag, attributes), pos = (
            html[pos : token.start()],
            token.groups(),
            token.end(),
        )
        tag = tag and tag.lower()
        if tag in _RAW_TEXT_TAGS and not slash and not _is_self_closing(attributes):
            end_match = _RAW_TEXT_END[tag].search(html, pos)
            tag = None
            pos = end_match.end() if end_match else len(html)
        yield text, tag, bool(slash), attributes
    yield html[pos:], None, False, ""


def _parse_roles(attributes: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_main)`` based on an element's attributes."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".split()
    words = (
        word
        for name in names
        if not _MODIFIER_CLASS.fullmatch(name)
        for word in re.split("[^a-z]+", name)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words),
        values.get("role") == "main",
    )


class Page:
    """A parsed page: its block-level ``elements``, parents before children, and its text ``blocks`` in document order."""

    def __init__(self, html: str | None):
        self.elements, self.blocks = [Element("html")], []
        self._open, self._open_tags, self._block = (
            [self.elements[0]],
            Counter(),
            self.elements[0],
        )
        self._pending, self._linked = [], 0
        for text, tag, is_end_tag, attributes in _tokenize(html or ""):
            if text:
                self._add_text(text)
            if tag in _BLOCK_TAGS and self._pending:
                self._end_block()
            if is_end_tag:
                self._close(tag)
            elif (
                tag
                and tag not in _VOID_TAGS
                and (tag in _BLOCK_TAGS or not _is_self_closing(attributes))
            ):
                self._start(tag, attributes)
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not text.isspace():
            element.parts.append(text.strip())
        if element.furniture is self._block.furniture:
            self._pending.append(
                unescape(_OVERLONG_REFERENCE.sub("&#0;", text)) if "&" in text else text
            )
            self._linked += len(text.strip()) if element.in_link else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self.blocks.append(Block(self._block, text, self._linked))
        self._pending, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and (
            self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._block.tag)
        parent = self._open[-1]
        is_boilerplate, is_main = (
            _parse_roles(attributes) if attributes else (False, False)
        )
        is_main = is_main or tag == "main"
        in_article = parent.in_article or tag == "article"
        in_link = parent.in_link or tag == "a"
        element = Element(
            tag,
            self._block,
            parent.furniture,
            parent.in_main or is_main,
            in_article,
            in_link,
        )
        if tag in _BOILERPLATE_TAGS or (
            is_boilerplate and not is_main and tag not in ("html", "body")
        ):
            element.furniture = element
        elif (
            tag in _HEADING_TAGS
            and (header := parent.furniture)
            and header.tag == "header"
            and header.in_article
        ):
            element.furniture = header.block.furniture
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self.elements.append(element)
            self._block = element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._block:
                self._end_block()
                self._block = element.block
            if element.parts:
                element.subtree = (
                    xxh3_64_intdigest("\0".join([element.tag, *element.parts]).encode())
                    >> 1
                )
                self._open[-1].parts.append(hex(element.subtree))
            if element.tag == tag:
                return
