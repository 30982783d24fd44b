"""A lenient, single-pass parser that splits HTML into text blocks in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass


def _parse_name_set(names: str) -> frozenset[bytes]:
    return frozenset(names.encode().split())


HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_CONTAINER_TAGS = _parse_name_set(
    "article aside body center div footer form header main nav section td"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _parse_name_set(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 "
    "h5 h6 hgroup hr li menu ol p pre summary table tbody tfoot th thead tr ul"
)
# Open blocks that a start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    b"li": _parse_name_set("li"),
    b"dt": _parse_name_set("dt dd"),
    b"dd": _parse_name_set("dt dd"),
    b"td": _parse_name_set("td th"),
    b"th": _parse_name_set("td th"),
    b"tr": _parse_name_set("td th tr"),
}
# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video"
)
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads adbox adslot advert adverts advertisement advertising banner promo promotion sponsor "
    "sponsored nav navbar navigation menu topbar breadcrumb breadcrumbs pagination pager header "
    "masthead footer contentinfo copyright sidebar aside complementary widget related recommended "
    "share sharing social cookie cookies consent gdpr notice disclaimer alert dialog modal popup "
    "newsletter subscribe signup login search comment comments commentlist replies reply "
    "responses disqus"
)
# Words that only describe position or structure, as in "top-nav" and "comment-list".
_LAYOUT_WORDS = _parse_name_set(
    "area article articles bar block bottom box buttons container entry form global inner item "
    "items left links list main outer page panel post posts primary reader right section site slot "
    "stories thread top unit user wrap wrapper"
)
_ARTICLE_TAGS = _parse_name_set("article main")
_SEMANTIC_TAGS = _BOILERPLATE_TAGS | _ARTICLE_TAGS
_NON_BOILERPLATE_TAGS = _parse_name_set("html body main")
# These elements are named after their text, as in "binary-search", so partial matches are ignored.
_TEXT_NAMED_TAGS = HEADING_TAGS | _parse_name_set("article section")

_ATTRIBUTES_PATTERN = rb"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rb"<(?:!--.*?(?:-->|\Z)"
    rb"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rb"|(/?)([a-z][^\s/>]*+)(" + _ATTRIBUTES_PATTERN + rb")(?:>|\Z)"
    rb"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(rb"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE_RE = re.compile(
    rb"class|role|id|hidden|style|itemprop", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as "has-sidebar" or "tag-social" describe the content and are not boilerplate.
_QUALIFIED_NAME_RE = re.compile(
    rb"(?:^|(?<=[\s_-]))(?:has|with|no|tag|category)[_-]\S+"
)
_HIDDEN_STYLE_RE = re.compile(
    rb"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its nearest ``block``, ``container`` and ``article`` ancestor-or-self.

    ``marks`` holds boilerplate keywords from its tag or from a fully matching class, id or role
    name, and ``hints`` holds those from partially matching names. The element spans the page's
    blocks from ``first`` (inclusive) to ``end`` (exclusive).
    """

    tag: bytes
    parent: Element | None = None
    first: int = 0
    end: int = 0
    marks: frozenset[bytes] = frozenset()
    hints: frozenset[bytes] = frozenset()
    classes: bytes = b""
    in_link: bool = False
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None

    @property
    def blocks(self) -> range:
        """The indices of the blocks inside this element."""
        return range(self.first, self.end)


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its byte range in the page."""

    text: str
    start: int
    end: int
    link_share: float
    element: Element


class Page:
    """A parsed page: its ``elements`` in document order and its non-empty text ``blocks``."""

    def __init__(self, markup: bytes) -> None:
        root = Element(b"")
        root.block = root.container = root
        self.elements, self.blocks = [root], []
        self._markup = markup
        self._current = root
        self._open = Counter()
        self._runs = []
        self._hidden_by: Element | None = None
        position = 0
        for match in _MARKUP_RE.finditer(markup):
            start, end = match.span()
            if position < start:
                self._text(position, start)
            position = end
            _, closing_slash, tag, attributes = match.groups()
            if tag and closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(position, len(markup))
        self._flush()
        while self._current:
            self._current.end, self._current = len(self.blocks), self._current.parent

    def _text(self, start: int, end: int) -> None:
        if self._hidden_by is None and (self._runs or self._markup[start:end].strip()):
            self._runs.append((start, end, self._current.in_link))

    def _flush(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        raw_text = b"".join([self._markup[start:end] for start, end, _ in runs])
        text = raw_text.decode(errors="replace")
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF_RE.sub("�", text))
        if text := " ".join(text.split()):
            link_density = sum(
                end - start for start, end, in_link in runs if in_link
            ) / len(raw_text)
            self.blocks.append(
                Block(text, runs[0][0], runs[-1][1], link_density, self._current.block)
            )

    def _start(self, tag: bytes, attributes: bytes) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._flush()
            while (
                open_tag := self._current.block.tag
            ) == b"p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag in _VOID_TAGS or (
            attributes.endswith(b"/") and not is_block and tag != b"a"
        ):
            return
        parent = self._current
        element = Element(tag, parent, len(self.blocks), article=parent.article)
        if (
            tag in _SEMANTIC_TAGS
            or attributes
            and _RELEVANT_ATTRIBUTE_RE.search(attributes)
        ):
            _annotate_element(element, attributes)
        element.in_link = parent.in_link or (
            tag == b"a" and b"href" in attributes.lower()
        )
        element.block = element if is_block else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        if not is_block and (element.marks or element.hints):
            self._judge_inline(element)
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _judge_inline(self, element: Element) -> None:
        """Hide inline boilerplate.

        A class, id or role name alone never removes text from a paragraph, listing or sentence.
        """
        in_prose = element.block is not element.container or self._runs
        is_hidden = element.tag in _BOILERPLATE_TAGS or b"hidden" in element.marks
        if element.marks and (is_hidden or not in_prose):
            self._hidden_by = self._hidden_by or element
        else:
            element.marks = element.hints = frozenset()

    def _close(self, tag: bytes) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
        while self._open[tag]:
            closed = self._current
            if closed is closed.block:
                self._flush()
            if closed is self._hidden_by:
                self._hidden_by = None
            self._open[closed.tag] -= 1
            closed.end, self._current = len(self.blocks), closed.parent
            if closed.tag == tag:
                return


def _annotate_element(element: Element, attributes: bytes) -> None:
    """Set an element's ``classes``, ``marks``, ``hints`` and ``article`` from its start tag."""
    marks = _BOILERPLATE_TAGS & {element.tag}
    hints = frozenset()
    is_article = element.tag in _ARTICLE_TAGS
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        name, value = name.lower(), b"".join(value_groups)
        if name == b"class":
            element.classes = value
        if name in (b"class", b"role") or (
            name == b"id" and element.tag not in HEADING_TAGS
        ):
            full_matches, partial_matches = _extract_boilerplate_words(value)
            marks = marks | full_matches
            hints = hints | partial_matches
        elif name == b"hidden" or (name == b"style" and _HIDDEN_STYLE_RE.search(value)):
            marks |= {b"hidden"}
        is_article |= (name, value) in (
            (b"role", b"main"),
            (b"itemprop", b"articleBody"),
        )
    if is_article:
        element.article = element
    if element.tag not in _NON_BOILERPLATE_TAGS:
        element.marks = marks
        element.hints = frozenset() if element.tag in _TEXT_NAMED_TAGS else hints


def _extract_boilerplate_words(names: bytes) -> tuple[set[bytes], set[bytes]]:
    """Return the boilerplate words from fully matching names and from partially matching names.

    A name matches fully if it contains only boilerplate and layout words.
    """
    full_matches, partial_matches = set(), set()
    for name in _QUALIFIED_NAME_RE.sub(b"", names).split():
        words = set(map(bytes.lower, _NAME_WORD_RE.findall(name))) - _LAYOUT_WORDS
        (full_matches if words <= _BOILERPLATE_WORDS else partial_matches).update(
            words & _BOILERPLATE_WORDS
        )
    return full_matches, partial_matches
