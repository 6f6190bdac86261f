"""Parse possibly malformed HTML into tokens for the start, end and text of each block element."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

from tidytally.llm.page_templates import fingerprint

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!(?=--).*?(?:-->|\Z)"
    rf"|<(?P<opaque>script|style|title|textarea|noscript|template|iframe|svg)(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>"
    r".*?(?:</(?P=opaque)\s*>|\Z)"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as ``has-sidebar`` or ``tag-cookies`` describe an element's state or metadata, not its purpose.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:has|with|without|no|tag|category)[-_]\S*|comments[-_](?:open|closed))"
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout elements, as opposed to text content elements.
CONTAINER_TAGS = frozenset(
    "div section article main center table thead tbody tfoot tr td th".split()
)
_TEXT_TAGS = HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption details summary".split()
)
# Text inside these is fallback content, shown only by browsers that do not support the element.
_MEDIA_TAGS = frozenset("audio video canvas object".split())
_BOILERPLATE_TAGS = _MEDIA_TAGS | set(
    "nav aside header footer form menu dialog button select address".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _TEXT_TAGS | _BOILERPLATE_TAGS
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Words in a class, id or role that mark an element as boilerplate rather than main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies share sharing sidebar social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)

_FINGERPRINT_CACHE_SIZE = 1 << 14
_fingerprint_cache: dict[tuple, int] = {}


def _cached_fingerprint(*parts: object) -> int:
    """Return a memoized ``fingerprint``. This code is pickled by value for the workers, which rules out ``lru_cache``."""
    if (hash_value := _fingerprint_cache.get(parts)) is None:
        if len(_fingerprint_cache) >= _FINGERPRINT_CACHE_SIZE:
            _fingerprint_cache.clear()
        hash_value = _fingerprint_cache[parts] = fingerprint(*parts)
    return hash_value


class Element:
    """A block element.

    ``path`` encodes the tags and names from the root to this element. ``role`` also encodes a container's position
    among siblings with the same path. Both are hashes seeded with the page's ``host`` and are consistent across tasks.
    """

    __slots__ = (
        "children",
        "is_article",
        "is_furniture",
        "kinds",
        "name",
        "parent",
        "path",
        "role",
        "tag",
    )

    def __init__(
        self, tag: str, name: str, parent: Element | None, host: int = 0
    ) -> None:
        self.tag = tag
        self.name = name
        self.parent = parent
        self.children: list[Element] = []
        self.kinds: dict[int, int] = {}
        self.is_article = self.is_furniture = False
        self.path = self.role = host
        if parent:
            self.path = _cached_fingerprint("path", parent.path, tag, name)
            parent.kinds[self.path] = ordinal = parent.kinds.get(self.path, 0) + 1
            self.role = _cached_fingerprint(
                "role", parent.role, self.path, ordinal if tag in CONTAINER_TAGS else 0
            )
            parent.children.append(self)


class Block(NamedTuple):
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed.

    ``token`` is a hash of the text and the element's path.
    """

    element: Element
    text: str
    token: int
    n_chars: int
    link_chars: int
    n_links: int


class Page:
    """A parsed page with its ``elements`` (root first), ``blocks`` and ``tokens``, all in document order.

    Each element emits the token ``role`` when it opens and ``~role`` when it closes.
    """

    def __init__(self, source: str, host: int = 0) -> None:
        self.elements = [Element("body", "", None, host)]
        self.blocks: list[Block] = []
        self.tokens = [host]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._n_links = 0

        offset = 0
        for markup in _MARKUP_PATTERN.finditer(source):
            if markup.start() > offset:
                self._add_text(source[offset : markup.start()])
            offset = markup.end()
            closing, tag, attributes = markup.group("closing", "tag", "attributes")
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(source[offset:])
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        self._texts.append(text := html.unescape(text))
        if self._in_link:
            self._link_chars += len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._texts.append(" ")
            return
        if tag in _IGNORED_TAGS:
            return
        if attributes.endswith(('"/', "'/", " /")):
            if tag in _BLOCK_TAGS:
                self._end_block()
            return
        if tag == "a" and "href" in attributes.lower():
            self._in_link, self._n_links = True, self._n_links + 1
        words, is_hidden = (
            _parse_names_and_hidden(tag, attributes) if attributes else ([], False)
        )
        if "header" in words and self._heads_content(tag):
            words = [word for word in words if word != "header"]
        has_boilerplate_marker = is_hidden or not (
            _BOILERPLATE_WORDS.isdisjoint(words) or self._open_tags["pre"]
        )
        if tag not in _BLOCK_TAGS and not has_boilerplate_marker:
            return

        self._end_block()
        while tag in _BLOCK_TAGS and (
            self._current.tag == "p"
            or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        element = self._current = Element(tag, " ".join(words[:2]), self._current)
        element.is_furniture = has_boilerplate_marker or tag in _BOILERPLATE_TAGS
        element.is_article = tag == "article" or "articlebody" in "".join(words)
        self.elements.append(element)
        self.tokens.append(element.role)
        self._open_tags[tag] += 1

    def _heads_content(self, tag: str) -> bool:
        """Return whether this tag, when named "header", is a section or table header rather than the page header."""
        if tag in ("h1", "tr"):
            return bool(self._open_tags["article"] or self._open_tags["main"])
        return tag in HEADING_TAGS or tag in ("thead", "th")

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if n_open := self._open_tags.get(tag):
            while self._open_tags[tag] == n_open:
                self._close()
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _close(self) -> None:
        self._end_block()
        self.tokens.append(~self._current.role)
        self._open_tags[self._current.tag] -= 1
        self._current, self._in_link = self._current.parent, False

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            token = fingerprint("text", self._current.path, text)
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(self._current, text, token, len(text), link_chars, self._n_links)
            )
            self.tokens.append(token)
        self._texts, self._link_chars, self._n_links = [], 0, 0


def _parse_names_and_hidden(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's names and whether it is hidden. Skip heading ids, which just repeat the text."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in HEADING_TAGS:
        values.pop("id", None)
    names = " ".join(
        [values[name] for name in ("role", "itemprop", "class", "id") if name in values]
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
    ], is_hidden
