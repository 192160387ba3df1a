"""Text, position and markup features for classifying HTML blocks as content or boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np

from claimsieve.llm.html_blocks import HEADING_TAGS, Block, Element

# Each feature's contribution to the log-odds of content, used before a classifier is fitted.
PRIOR_WEIGHTS = {
    "constant": -5.2,
    "log_words": 0.6,
    "link_share": -8.0,
    "ends_sentence": 0.8,
    "has_stock_phrase": -2.5,
    "is_paragraph": 0.7,
    "is_heading": 1.0,
    "is_headline": 4.2,
    "in_main_region": 4.7,
    "beside_marked_content": -2.0,
}

# Tags and class, id or role tokens that commonly indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright crumbs
    dialog disclaimer discussion disqus foot footer gdpr legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popular popup promo recommended related replies
    reply respond responses search share sharing side sidebar signup social sponsor sponsored
    subscribe tags teaser toolbar topbar trending widget""".split()
)
# Header tokens. Headers count as page boilerplate unless they are inside the article.
_HEADER_NAMES = {"header", "head"}
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_MAIN_NAMES = {"content", "main"}

_STOCK_PHRASE = re.compile(
    r"©| [|·»] |all rights reserved|advertisement|sponsored|cookies|privacy policy|subscribe",
    re.IGNORECASE,
)
_MAX_STOCK_BLOCK_LENGTH = 200
_SENTENCE_ENDS = tuple('.!?:…。！？"”»)')
_CHARACTERS_PER_WORD = 6

# Score multipliers for a region that is marked as content, and for one that contains a headline
# or the first long block after a headline.
_CONTENT_BONUS, _HEADLINE_BONUS = 3.0, 3.0
_MIN_LEAD_LENGTH = 100


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's feature row and markup label (1 content, -1 boilerplate, 0 unlabeled)."""
    boilerplate = _find_boilerplate(blocks, elements)
    content_elements = _select_subtrees(elements, _is_content)
    candidates = [block for block in blocks if block.element not in boilerplate]
    main_region = _select_subtrees(
        elements, _find_main_region(candidates, elements, content_elements).__contains__
    )
    headline = _find_headline(candidates, main_region)
    main_content = main_region & content_elements

    features = [
        (
            1.0,
            math.log1p(len(block.text) / _CHARACTERS_PER_WORD),
            block.link_share**2,
            block.text.endswith(_SENTENCE_ENDS),
            len(block.text) <= _MAX_STOCK_BLOCK_LENGTH
            and bool(_STOCK_PHRASE.search(block.text)),
            block.element.container.tag in ("p", "pre", "blockquote"),
            block.element.container.tag in HEADING_TAGS,
            block is headline,
            block.element in main_region,
            bool(main_content)
            and block.element not in main_content
            and block is not headline,
        )
        for block in blocks
    ]
    labels = [
        -1 if block.element in boilerplate else block.element in main_content
        for block in blocks
    ]
    return np.array(features, float).reshape(-1, len(PRIOR_WEIGHTS)), np.array(
        labels, int
    )


def _is_article(element: Element) -> bool:
    name_match = element.tag not in ("html", "body") and element.names & _ARTICLE_NAMES
    return element.tag == "article" or bool(name_match)


def _is_content(element: Element) -> bool:
    name_match = element.tag not in ("html", "body") and element.names & _MAIN_NAMES
    return element.tag == "main" or bool(name_match) or _is_article(element)


def _select_subtrees(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match the predicate and all their descendants."""
    selected: set[Element] = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _sum_by_element(
    blocks: list[Block], elements: list[Element], metric: Callable[[Block], float]
) -> Counter[Element | None]:
    """Sum a block metric over each element's subtree. The None key holds the page total."""
    totals: Counter[Element | None] = Counter()
    for block in blocks:
        totals[block.element] += metric(block)
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _find_boilerplate(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the elements that the markup identifies as boilerplate.

    A form or an element with a name like `with-sidebar` may wrap the main content. It is exempt if
    it contains most of the non-link text and a landmark: `main`, falling back to `h1`, then `article`.
    """
    text_lengths = _sum_by_element(blocks, elements, _non_link_text_length)
    article_elements = _select_subtrees(elements, _is_article)
    landmarks = (
        [e for e in elements if e.tag == tag] for tag in ("main", "h1", "article")
    )
    landmark_ancestors = _with_ancestors(next(filter(None, landmarks), []))

    def is_boilerplate(element: Element) -> bool:
        if element.tag in _BOILERPLATE_TAGS or element.tag in ("html", "body", "main"):
            return element.tag in _BOILERPLATE_TAGS
        if element.tag == "header" or element.names & _HEADER_NAMES:
            is_candidate = (
                element not in article_elements and element.parent.tag != "main"
            )
        else:
            is_candidate = element.tag == "form" or bool(
                element.names & _BOILERPLATE_NAMES
            )
        wraps_content = (
            element.tag != "header"
            and element in landmark_ancestors
            and text_lengths[element] > text_lengths[None] / 2
        )
        return is_candidate and not wraps_content

    return _select_subtrees(elements, is_boilerplate)


def _find_main_region(
    blocks: list[Block], elements: list[Element], content_elements: set[Element]
) -> set[Element]:
    """Return the element with the most non-link text directly under it, plus matching siblings.

    Wrappers that add no blocks of their own are skipped. If the best element is inside one marked
    as content, that ancestor is used instead.
    """
    block_counts = _sum_by_element(blocks, elements, lambda _: 1)
    effective_parents = {elements[0]: elements[0]}
    for element in elements[1:]:
        keep_parent = block_counts[element.parent] > block_counts[
            element
        ] or _is_content(element.parent)
        effective_parents[element] = (
            element.parent if keep_parent else effective_parents[element.parent]
        )

    scores: Counter[Element] = Counter()
    headline_regions, awaiting_lead = set(), False
    for block in blocks:
        container = block.element.container
        parent = (
            container
            if block_counts[container] > 1 or _is_content(container)
            else effective_parents[container]
        )
        scores[parent] += _non_link_text_length(block)
        scores[effective_parents[parent]] += _non_link_text_length(block) / 3
        is_headline = container.tag == "h1" and block.link_share < 1
        if is_headline or (
            awaiting_lead and _non_link_text_length(block) >= _MIN_LEAD_LENGTH
        ):
            headline_regions.add(parent)
            awaiting_lead = is_headline

    def weighted_score(element: Element) -> float:
        bonus = _CONTENT_BONUS if element in content_elements else 1
        return (
            scores[element]
            * bonus
            * (_HEADLINE_BONUS if element in headline_regions else 1)
        )

    best = max(scores, key=weighted_score, default=elements[0])
    content_ancestors = [
        element for element in _with_ancestors([best]) if _is_content(element)
    ]
    best = max(
        content_ancestors or [best],
        key=lambda e: (e.tag == "article", _is_article(e), e.depth),
    )
    if best.tag == "article" or not (best.names or best.tag == "section"):
        return {best}
    sibling_key = (best.parent, best.tag, best.names)
    return {
        element
        for element in elements
        if (element.parent, element.tag, element.names) == sibling_key
    }


def _find_headline(blocks: list[Block], main_region: set[Element]) -> Block | None:
    """Return the first `h1` block in the main region, falling back to the last one before it."""
    fallback, reached_region = None, False
    for block in blocks:
        reached_region |= block.element in main_region
        if block.element.container.tag == "h1":
            if block.element in main_region:
                return block
            fallback = fallback if reached_region else block
    return fallback
