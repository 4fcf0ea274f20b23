"""Parse an HTML page into a token sequence of block start tags, block end tags and the text blocks between them.

A token's role is a hash of its path from the root, so the same tag or text has a different role under a different
path. Malformed markup is repaired much as in a browser, and start and end tokens are always balanced.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag names, grouped by how they are handled.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
_NO_CONTENT_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select video".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Words in a class, id or ARIA role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# Words that only describe position or presentation. Any other word next to a boilerplate word may be a topic.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box btn button buttons col container content form global header icon "
    "icons inline inner item items js left link links list main mobile outer page panel post posts primary reader "
    "right secondary section signup site slot sticky stories text thread tools top unit user wrap wrapper".split()
)

# These suffixes mark a name as boilerplate even next to topic words, unless the name was generated from a title.
_BOILERPLATE_SUFFIXES = frozenset(
    "ad ads advert advertisement breadcrumbs comments nav navbar sidebar widget".split()
)

# Names with these prefixes describe an element's topic or state rather than its type.
_LABEL_PREFIXES = frozenset("category has no tag topic with without".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class NameHint(IntEnum):
    """How strongly an element's names suggest boilerplate: `share-buttons` is definite, `share-price` is ambiguous."""

    PLAIN = 0
    MENTIONS_FURNITURE = 1
    NAMES_FURNITURE = 2


class _Tag(NamedTuple):
    name: str
    label: bytes
    is_furniture: bool
    naming: NameHint


def _split_name_words(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]


def _classify_name(name: str, is_title: bool = False) -> NameHint:
    words = [word for word in _split_name_words(name) if len(word) > 1]
    if _BOILERPLATE_WORDS.isdisjoint(words) or words[0] in _LABEL_PREFIXES:
        return NameHint.PLAIN
    if (
        set(words) <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
        or words[-1] in _BOILERPLATE_SUFFIXES
        and not is_title
    ):
        return NameHint.NAMES_FURNITURE
    return NameHint.MENTIONS_FURNITURE


@lru_cache(4096)
def _parse_tag(name: str, attribute_text: str) -> _Tag:
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    class_and_role = f"{attributes.get('class', '')} {attributes.get('role', '')}"
    element_id = attributes.get("id", "")
    # Heading and section ids are anchors generated from the title, so exclude them from the label.
    is_anchor = name in HEADING_TAGS or name == "section"
    label = " ".join(
        [
            name,
            *sorted(
                set(
                    _split_name_words(
                        class_and_role
                        if is_anchor
                        else f"{class_and_role} {element_id}"
                    )
                )
            ),
        ]
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    id_hint = (
        NameHint.PLAIN
        if name in HEADING_TAGS
        else _classify_name(element_id, is_title=is_anchor)
    )
    hint = (
        NameHint.NAMES_FURNITURE
        if name == "form"
        else max([id_hint, *map(_classify_name, class_and_role.split())])
    )
    return _Tag(name, label.encode(), is_hidden or name in _BOILERPLATE_TAGS, hint)


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
    """
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))


def _hash_tag_path(parent_hash: int, label: bytes) -> int:
    return xxh3_64_intdigest(label, parent_hash) >> 1


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `is_furniture` marks definite boilerplate, while `naming` is only a hint."""

    name: str
    role: int
    parent: Element | None
    is_furniture: bool = False
    naming: NameHint = NameHint.PLAIN
    in_article: bool = False


class Block(NamedTuple):
    """The text between two block tags, with its link character count."""

    role: int
    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    name: str
    element: Element
    in_link: bool
    is_hidden: bool


class Page:
    """A parsed page. `tokens` holds roles in document order, with an element's end tag encoded as `~role`."""

    def __init__(self, html: str) -> None:
        self.root = Element("body", 0, None)
        self.elements: list[Element] = []
        self.blocks: list[Block] = []
        self.tokens: list[int] = []
        self._stack = [_OpenElement("", self.root, False, False)]
        self._open_names: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._text(parts[0])
        for name, attribute_text, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if name and name[0] == "/":
                self._close(name[1:].lower())
            elif name:
                self._open(name.lower(), attribute_text)
            if text:
                self._text(text)
        while len(self._stack) > 1:
            self._pop()
        self._end_block()

    def _text(self, text: str) -> None:
        top = self._stack[-1]
        if not top.is_hidden:
            self._pieces.append(_decode_char_refs(text) if "&" in text else text)
            if top.in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].element
            role = _hash_tag_path(element.role, b">" + text.encode())
            self.blocks.append(
                Block(role, element, text, min(self._link_chars, len(text)))
            )
            self.tokens.append(role)
        self._pieces, self._link_chars = [], 0

    def _open(self, name: str, attribute_text: str) -> None:
        if name == "br":
            self._pieces.append(" ")
        elif name == "hr":
            self._end_block()
        elif name in _BLOCK_TAGS:
            self._open_block(_parse_tag(name, attribute_text))
        elif name not in _NO_CONTENT_TAGS:
            top = self._stack[-1]
            tag = _parse_tag(name, attribute_text)
            # Syntax highlighters use classes such as "comment", and a link's class does not describe its text.
            has_boilerplate_name = (
                tag.naming == NameHint.NAMES_FURNITURE
                and name != "a"
                and not self._in_code()
            )
            is_hidden = top.is_hidden or tag.is_furniture or has_boilerplate_name
            self._stack.append(
                _OpenElement(name, top.element, top.in_link or name == "a", is_hidden)
            )
            self._open_names[name] += 1

    def _in_code(self) -> bool:
        return bool(self._open_names["pre"] or self._open_names["code"])

    def _open_block(self, tag: _Tag) -> None:
        while tag.name in _CLOSED_BY.get(self._stack[-1].element.name, ()):
            self._close(self._stack[-1].element.name)
        if self._pieces:
            self._end_block()
        top = self._stack[-1]
        parent = top.element
        is_banner = tag.name == "header" and not parent.in_article
        is_boilerplate = tag.is_furniture or is_banner or top.is_hidden
        in_article = parent.in_article or tag.name in ("article", "main")
        element = Element(
            tag.name,
            _hash_tag_path(parent.role, tag.label),
            parent,
            is_boilerplate,
            tag.naming,
            in_article,
        )
        self.elements.append(element)
        self.tokens.append(element.role)
        self._stack.append(_OpenElement(tag.name, element, top.in_link, False))
        self._open_names[tag.name] += 1

    def _close(self, name: str) -> None:
        if not self._open_names[name]:
            return
        if name not in _BLOCK_TAGS:
            # An inline end tag cannot close an element opened outside the current block.
            nearest = next(
                item.name
                for item in reversed(self._stack)
                if item.name == name or item.name in _BLOCK_TAGS
            )
            if nearest != name:
                return
        while self._pop() != name:
            pass

    def _pop(self) -> str:
        name, element, _, _ = self._stack[-1]
        if name in _BLOCK_TAGS:
            if self._pieces:
                self._end_block()
            self.tokens.append(~element.role)
        self._stack.pop()
        self._open_names[name] -= 1
        return name
