"""Extract the article from a page's blocks, based on how much of each block repeats across the host.

The article is the run of unique text from the headline through the *body*: the flow with the most
text not found on the host's other pages. A *flow* is a container grouped with its similar siblings.
The run can span containers, skips repeated blocks, and ends where repeated text starts a non-article
section. Markup is only used for boilerplate that repetition cannot detect, such as ads that differ
from page to page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from cellwake.llm.kernels.page_tree import HEADING_TAGS, Block, Element, Page

# Minimum fraction of repeated (or link) text for a block to be classified as repeated (or a link).
MAJORITY_THRESHOLD = 0.7
# Weight of repeated text relative to unique text. Non-zero so duplicated articles are still found.
_REPEATED_WEIGHT = 0.05
_BYLINE_BLOCKS = 1
# Articles can have their own headers, so this marker only applies before the headline.
_HEADER_MARKS = frozenset([b"header"])
# Markers of link-based boilerplate. On text without links, these words describe a topic instead.
_LINK_MARKS = frozenset(
    b"navigation recommended related search share sharing social".split()
)
# Matches a comments section heading in English, German, French or Spanish.
_COMMENTS_HEADING_RE = re.compile(
    r"[\W\d]*(comments|kommentare|commentaires|comentarios)[\W\d]*", re.I
)


class Article:
    """Article extractor for a single page.

    ``common`` and ``pervasive`` give the fraction of each block that appears on many, and on nearly
    all, of the host's pages. Within the body only pervasive text is boilerplate, because articles
    quote and copy each other. An article that is itself a duplicate is kept in full.
    """

    def __init__(
        self, page: Page, common: Sequence[float], pervasive: Sequence[float]
    ) -> None:
        self._page = page
        self._elements = [block.element for block in page.blocks]
        self._is_common = [fraction >= MAJORITY_THRESHOLD for fraction in common]
        self._is_pervasive = [fraction >= MAJORITY_THRESHOLD for fraction in pervasive]
        self._weights = list(map(_compute_block_weight, page.blocks, common, pervasive))
        self._titles = {
            i: element.tag
            for i, element in enumerate(self._elements)
            if element.tag in HEADING_TAGS and not self._is_common[i]
        }
        self._marks = _resolve_boilerplate_marks(page, self._weights, self._titles)
        self._flows = _flows(self._elements)

    def blocks(self) -> list[Block]:
        """Return the article's blocks in page order, or an empty list if the page is all boilerplate."""
        tagged_indices = (
            i for i, element in enumerate(self._elements) if element.article
        )
        body = self._body(tagged_indices) or self._body(range(len(self._elements)))
        if all(self._is_pervasive[i] and not self._elements[i].article for i in body):
            return []
        headline = self._headline(body[0])
        headline_article = self._elements[headline].article
        if headline_article and headline_article.tag == b"article":
            body = self._body(headline_article.blocks) or body
        selected = self._run(self._stretch(min(headline, body[0]), body), body)
        return [self._page.blocks[i] for i in selected]

    def _body(self, candidates: Iterable[int]) -> list[int]:
        """Return the block indices of the highest-weighted flow. Ties go to the first flow."""
        content = [i for i in candidates if not self._marks[i]]
        weights = Counter()
        for i in content:
            weights[self._flows[i]] += self._weights[i]
        best_flow = max(weights, key=weights.get, default=None)
        return [i for i in content if self._flows[i] is best_flow]

    def _headline(self, body_start: int) -> int:
        """Return the index of the highest-level unique heading at or before ``body_start``.

        Ties go to the nearest heading. Except for an ``h1``, at most a byline may separate the
        heading from the body. Falls back to ``body_start`` if no heading qualifies.
        """
        candidates, n_boilerplate = [], 0
        for i in range(body_start, -1, -1):
            if self._marks[i] <= _HEADER_MARKS:
                n_boilerplate += self._is_common[i] or self._is_link(i)
                if i in self._titles and (
                    n_boilerplate <= _BYLINE_BLOCKS or self._titles[i] == b"h1"
                ):
                    candidates.append(i)
        return min(candidates, key=self._titles.get, default=body_start)

    def _is_link(self, i: int) -> bool:
        return (
            self._page.blocks[i].link_share >= MAJORITY_THRESHOLD
            and self._elements[i].tag not in HEADING_TAGS
        )

    def _stretch(self, start: int, body: list[int]) -> range:
        """Return the candidate block range, from the headline to the end of the enclosing container.

        An element explicitly tagged as the article determines the end. Otherwise the range also
        includes the sibling containers adjacent to the body.
        """
        flow = self._flows[body[0]]
        enclosing = self._elements[body[-1]].container
        while enclosing.first > start:
            enclosing = enclosing.parent.container
        end = min(enclosing.end, (flow.article or enclosing).end)
        if flow.article and flow.article.tag == b"article":
            return range(min(start, flow.article.first), flow.article.end)

        def can_extend_to(i: int) -> bool:
            is_sibling = self._elements[i].container.parent is flow.parent
            return (
                bool(self._marks[i] - _HEADER_MARKS)
                or is_sibling
                and not _is_standalone_container(flow)
            )

        if start not in self._titles:
            start = enclosing.first if enclosing is flow else start
            while start and can_extend_to(start - 1) and not self._marks[start - 1]:
                start -= 1
        while end < len(self._elements) and can_extend_to(end):
            end += 1
        return range(start, end)

    def _run(self, span: range, body: list[int]) -> list[int]:
        """Return the indices of the unique blocks in ``span``, excluding non-article sections.

        A repeated heading, or any repeated block after the body, starts an aside such as a comments
        section. The aside lasts until the text returns to one of the article's flows. If it returns
        immediately, the heading is kept as part of the article, unless it is a comments heading.
        """
        blocks = self._page.blocks
        flow = self._flows[body[0]]
        n_unique_chars = sum(
            len(blocks[i].text) for i in body if not self._is_common[i]
        )
        is_duplicate = 10 * n_unique_chars < sum(len(blocks[i].text) for i in body)
        in_article_tag = flow.article and flow.article.tag == b"article"
        # Similar sibling sections are treated as chapters, regardless of their headings.
        continuations = (
            i for i in span if self._flows[i] is not self._elements[i].container
        )
        chapters = {
            self._flows[i] for i in continuations if self._flows[i].tag == b"section"
        }
        selected = []
        article_flows = set()
        heading = None
        in_aside = False
        for i in span:
            element = self._elements[i]
            in_body = self._flows[i] is flow or self._flows[i] in article_flows
            if (
                self._marks[i] - _HEADER_MARKS
                or not in_article_tag
                and self._is_insert(i, body)
            ):
                continue
            if (
                not is_duplicate
                and (self._is_pervasive if in_body else self._is_common)[i]
            ):
                heading = i if element.tag in HEADING_TAGS else None
                starts_aside = heading == i or i > body[-1] and not in_article_tag
                in_aside |= (
                    starts_aside
                    and bool(article_flows)
                    and self._flows[i] not in chapters
                )
            elif in_aside and self._flows[i] not in article_flows:
                continue
            elif heading == i - 1 and in_aside and self._opens_comments(heading):
                break
            elif not self._is_link(i) or (in_body and element.tag == b"p"):
                selected += [heading, i] if heading == i - 1 else [i]
                in_aside = False
                if element.tag not in HEADING_TAGS:
                    article_flows.add(self._flows[i])
        return selected

    def _opens_comments(self, heading: int) -> bool:
        """Return whether a heading starts a comments section within its parent element."""
        has_next_block = heading + 1 < self._elements[heading].parent.end
        return has_next_block and bool(
            _COMMENTS_HEADING_RE.fullmatch(self._page.blocks[heading].text)
        )

    def _is_insert(self, i: int, body: list[int]) -> bool:
        """Return whether a block is bare text in a container of another flow, between body blocks."""
        element = self._elements[i]
        flow = self._flows[body[0]]
        is_between = body[0] < i < body[-1] and element.parent is flow.parent
        return (
            is_between and element is element.container and self._flows[i] is not flow
        )


def _compute_block_weight(block: Block, common: float, pervasive: float) -> float:
    """Return the block's character count, with a small non-zero weight for links and repeated text."""
    uniqueness = 1 - common + _REPEATED_WEIGHT * (1.01 - pervasive)
    return len(block.text) * (1.01 - block.link_share) * uniqueness


def _is_standalone_container(container: Element) -> bool:
    return container.tag == b"td" or container.article is container


def _flows(elements: Sequence[Element]) -> list[Element]:
    """Return the flow of each block, identified by the flow's first container.

    Siblings with the same tag and classes form one flow if they are sections, have a class, or
    contain one block each. Table cells and articles are never grouped.
    """
    first_by_key, flow_by_container = {}, {}
    for container, n_blocks in Counter(
        element.container for element in elements
    ).items():
        is_groupable = container.tag == b"section" or container.classes or n_blocks == 1
        key = container.parent, container.tag, container.classes
        is_standalone = _is_standalone_container(container) or not is_groupable
        flow_by_container[container] = (
            container if is_standalone else first_by_key.setdefault(key, container)
        )
    return [flow_by_container[element.container] for element in elements]


def _resolve_boilerplate_marks(
    page: Page, weights: Sequence[float], headings: dict[int, bytes]
) -> list[frozenset[bytes]]:
    """Return each block's inherited boilerplate markers, except those overridden by unique text.

    Markers are ignored on an element that contains a main heading and more text than all unmarked
    elements. Hints are ignored on an element that contains most of the remaining text or starts with
    a unique heading. On an element without links, link-related hints are always ignored, and
    link-related markers are ignored if it starts with a unique heading.
    """

    def propagate_marks(
        get_marks: Callable[[Element], frozenset],
    ) -> list[frozenset[bytes]]:
        marks = {None: frozenset()}
        for element in page.elements:
            marks[element] = marks[element.parent]
            if element.marks or element.hints:
                marks[element] |= get_marks(element)
        return [marks[block.element] for block in page.blocks]

    def accumulate_weights(marks: Sequence[frozenset]) -> list[float]:
        text_weights = (
            0 if marks[i] or i in headings else weight
            for i, weight in enumerate(weights)
        )
        return list(accumulate(text_weights, initial=0))

    def sum_within(prefix_sums: Sequence[float], element: Element) -> float:
        return prefix_sums[element.end] - prefix_sums[element.first]

    raw_marks = propagate_marks(lambda element: element.marks)
    main_indices = {
        e.first for e in page.elements if e.tag in (b"h1", b"main") and e.blocks
    }
    main_indices.update(sorted(headings, key=headings.get)[:1])
    has_conflict = any(raw_marks[i] for i in main_indices.union(headings))
    if not has_conflict and not any(e.hints for e in page.elements):
        return raw_marks
    main_cumsum = list(
        accumulate((i in main_indices for i in range(len(weights))), initial=0)
    )
    text_cumsum = accumulate_weights([frozenset()] * len(weights))
    unmarked_total = accumulate_weights(raw_marks)[-1]
    link_cumsum = list(
        accumulate((block.link_share > 0 for block in page.blocks), initial=0)
    )

    def filter_link_marks(
        marks: frozenset[bytes], element: Element
    ) -> frozenset[bytes]:
        return marks if sum_within(link_cumsum, element) else marks - _LINK_MARKS

    def resolve_marks(element: Element) -> frozenset[bytes]:
        if (
            sum_within(main_cumsum, element)
            and sum_within(text_cumsum, element) > unmarked_total
        ):
            return frozenset()
        return (
            filter_link_marks(element.marks, element)
            if element.first in headings
            else element.marks
        )

    remaining_cumsum = accumulate_weights(propagate_marks(resolve_marks))

    def resolve_hints(element: Element) -> frozenset[bytes]:
        is_content = (
            2 * sum_within(remaining_cumsum, element) > remaining_cumsum[-1]
            or element.first in headings
        )
        return frozenset() if is_content else filter_link_marks(element.hints, element)

    return propagate_marks(
        lambda element: resolve_marks(element) | resolve_hints(element)
    )
