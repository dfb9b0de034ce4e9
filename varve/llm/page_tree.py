"""Fault-tolerant HTML parser that builds a tree of block elements and their text blocks.

Every element and text block gets a *token*: a hash of its structural role. For an element, this
covers its path of tags and class names, plus its index among sibling containers of the same kind.
An unnamed ``div`` or ``td`` is identified by the block tag that it starts with. For a text block,
the hash covers its text and its element's role.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction.
CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
        "hgroup legend li ol p pre summary tfoot th thead ul".split()
    )
)
_BREAK_TAGS = frozenset({"br", "hr"})
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"<(?:"
    r"!--.*?(?:-->|\Z)"
    rf"|(?i:({'|'.join(_NON_RENDERED_TAGS)})(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z))"
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|[!?/][^>]*+>?|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Modifier names (such as "has-sidebar") and auto-generated names yield no words.
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S*|\b[A-Za-z]*+[0-9]++[A-Za-z]\w*|([A-Z]?[a-z]+|[A-Z]+)"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_][0-9]{2,}\b")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*(?<=[0-9])")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``kind`` is its token before its own sibling index is hashed in."""

    tag: str
    token: int
    kind: int
    parent: "Element | None"
    position: int
    is_furniture: bool
    has_text: bool = False
    children: list["Element"] = field(default_factory=list)


class Block(NamedTuple):
    """The text between block boundaries, with entities decoded and whitespace collapsed."""

    text: str
    token: int
    element: Element
    position: int
    link_chars: int


class Page(NamedTuple):
    """Elements and text blocks in document order. The first element is the root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse a page in linear time. Unclosed elements end with their parent or the page."""
    builder = _PageBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    tags = zip_longest(parts[2::5], parts[3::5], parts[4::5], parts[5::5], parts[8::5])
    for slash, name, attributes, text, next_name in tags:
        if name:
            tag = name.lower()
            if tag in _BLOCK_TAGS:
                builder.end_block()
                if slash:
                    builder.close(tag)
                elif tag != "svg" or not attributes.endswith("/"):
                    builder.open(tag, attributes, next_name)
            elif tag in _BREAK_TAGS:
                builder.end_block()
            elif tag == "a":
                builder.in_link = not slash and "href" in attributes.lower()
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self):
        self._current = Element("html", 0, 0, None, 0, False)
        self.page = Page([self._current], [])
        self.in_link = False
        self._open_tags = Counter()
        self._kinds_seen = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._position = 0
        self._has_frame, self._outer_form = False, self._current

    def add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric character references: int() rejects numbers with thousands of digits.
            text = unescape(
                _OVERSIZED_CHARREF_PATTERN.sub(r"&#0\1", text) if "&#" in text else text
            )
        self._pieces.append(text)
        if self.in_link:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._position += 1
                self._current.has_text = True
                token = _hash_token(text, self._current.kind)
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(
                    Block(text, token, self._current, self._position, link_chars)
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str, next_tag: str | None) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.close(self._current.tag)
        parent = self._current
        names, has_boilerplate_marker = _parse_attributes(attributes)
        if not names and tag in ("div", "td"):
            names = next_tag if next_tag in _BLOCK_TAGS and next_tag != tag else ""
        token = kind = _hash_token(f"<{tag} {names}", parent.token)
        if tag in CONTAINER_TAGS:
            self._kinds_seen[kind] += 1
            token = _hash_token(str(self._kinds_seen[kind]), kind)
        self._position += 1
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or has_boilerplate_marker
            and tag not in ("html", "body", "main")
        )
        self._current = Element(
            tag, token, kind, parent, self._position, is_boilerplate
        )
        parent.children.append(self._current)
        self.page.elements.append(self._current)
        self._open_tags[tag] += 1
        if tag in ("main", "article") and not self._has_frame:
            self._clear_frame()
        elif tag == "form" and self._open_tags["form"] == 1:
            self._outer_form = self._current
        elif tag == "h1" and self._open_tags["form"]:
            # Some sites wrap the whole page in one form.
            self._outer_form.is_furniture = False

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open_tags[closed_tag] -= 1
            self.in_link = False

    def _clear_frame(self) -> None:
        """Clear the boilerplate flag on containers and forms that enclose the first article.

        They are layout wrappers, regardless of their names.
        """
        if not any(self._open_tags[tag] for tag in _BOILERPLATE_TAGS - {"form"}):
            self._has_frame, element = True, self._current
            while not self._current.is_furniture and (element := element.parent):
                element.is_furniture = False


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name without serial numbers, and whether it is hidden or boilerplate."""
    values = {
        name.lower(): value.strip("'\"")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [values[name] for name in ("class", "id", "role") if name in values]
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(" ".join(names))}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return _SERIAL_NUMBER_PATTERN.sub("", "".join(names[:1])), is_hidden or bool(
        words & _BOILERPLATE_WORDS
    )


def _hash_token(content: str, seed: int) -> int:
    return xxh3_64_intdigest(content.encode(), seed) >> 1
