"""Compute per-element weights for the text used in a page's tag path ratios.

A name such as ``sidebar`` is only a heuristic signal: it may also describe the layout around the
article, or the topic of one of its sections. Names therefore only down-weight an element, by an
amount that depends on its content. Reader comments and teasers are also detected structurally, as
repeated subtrees that each contain a byline.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from grantscope.llm.page_blocks import HEADINGS, Block, Element, ElementName, Page

# Sentence punctuation of the Latin, Arabic, Devanagari and CJK scripts.
PUNCTUATION = re.compile("[.,;:!?،؛؟।。、，；：！？]")
# Blocks with a link density above this threshold are treated as links.
LINK_DENSITY_THRESHOLD = 0.8
_MAX_BYLINE_LENGTH = 60
_MARGIN_WEIGHT, _REPLY_WEIGHT = 0.01, 0.02

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts comment comments complementary contentinfo footer modal
    navbar newsletter popup promo sponsored""".split()
)
# Keywords that indicate sidebars, except on pages that put all their text in such containers.
_LAYOUT_WORDS = frozenset(["sidebar", "widget"])
# Keywords that indicate a notice, unless used as a section anchor.
_NOTICE_WORDS = frozenset(
    "alert consent cookie cookies dialog notice subscribe".split()
)
# Keywords that indicate links or replies, but may also be the topic of a prose section.
_TOPIC_WORDS = frozenset(
    """breadcrumb breadcrumbs discussion menu nav navigation pagination related replies reply
    responses share social sponsor""".split()
)
# Prefixes and suffixes of names that describe a state or category, e.g. ``has-sidebar``.
_STATE_PREFIXES = frozenset("category has no tag topic with without".split())
_STATE_SUFFIXES = frozenset("allowed closed disabled enabled free".split())
# Header keywords, and the keywords that distinguish an article header from the site header.
_HEADER_WORDS = frozenset("banner header masthead".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_NAMES = frozenset([("content",), ("main",)])
_NUMBERED_PART = re.compile(
    r"(?i)(?:chapter|day|example|figure|part|step|table|tip)?\W*\d+"
)
_REPLIES = (
    "(?:comments?|repl(?:y|ies)|responses?|kommentare?|commentaires?|comentarios?)"
)
_REPLIES_HEADING = re.compile(
    rf"(?i)(?:(\d+|no|one|readers?'?|user|leave a|add a) )?{_REPLIES}( ?\(\d+\))?:?"
)


def is_link(block: Block) -> bool:
    """Return whether a block consists mostly of link text."""
    return block.link_share > LINK_DENSITY_THRESHOLD


def _is_byline(block: Block) -> bool:
    """Return whether a block looks like a comment's author line or a teaser's title."""
    if block.tag in HEADINGS:
        return is_link(block)
    is_short = len(block.text) <= _MAX_BYLINE_LENGTH and not PUNCTUATION.match(
        block.text[-1]
    )
    return is_short and block.tag in ("article", "div", "header", "p")


def is_prose(block: Block) -> bool:
    """Return whether a block is prose rather than a link, heading or byline."""
    return not (is_link(block) or block.tag in HEADINGS or _is_byline(block))


@dataclass(slots=True)
class _SubtreeStats:
    """Aggregate statistics for an element and its descendants.

    Attributes:
        first: Index of the first block.
        size: Number of blocks.
        prose: Total length of prose text.
        linked: Total length of link text.
        headline: Whether the subtree contains an ``h1``.
        main: Whether the element is or contains a ``main`` element.
    """

    first: int
    size: int = 0
    prose: int = 0
    linked: float = 0
    headline: bool = False
    main: bool = False


def _compute_subtree_stats(page: Page) -> dict[Element, _SubtreeStats]:
    stats = {
        el: _SubtreeStats(len(page.blocks), main=el.tag == "main")
        for el in page.elements
    }

    def merge_stats(target: _SubtreeStats, source: _SubtreeStats) -> None:
        target.first = min(target.first, source.first)
        target.size += source.size
        target.prose += source.prose
        target.linked += source.linked
        target.headline |= source.headline
        target.main |= source.main

    for index, block in enumerate(page.blocks):
        lengths = len(block.text) * is_prose(block), len(block.text) * block.link_share
        merge_stats(
            stats[block.element], _SubtreeStats(index, 1, *lengths, block.tag == "h1")
        )
    for element in reversed(page.elements[1:]):
        merge_stats(stats[element.parent], stats[element])
    return stats


def _find_headings(blocks: list[Block]) -> dict[Element, tuple[str, str | None]]:
    """Map each heading, or its wrapper, to its level and its reply section's name, if any.

    A reply section can only start after the article text. A bare "Comments" may be a chapter title,
    and a count outside a heading may be just a label, so both get the weaker name ``replies``,
    which is scored by content.
    """
    headings, follows_prose = {}, False
    for block in blocks:
        is_heading = block.tag in HEADINGS
        follows_prose = block.tag != "h1" and (follows_prose or is_prose(block))
        match = follows_prose and _REPLIES_HEADING.fullmatch(block.text)
        has_qualifier = match and match.lastindex
        element = (
            block.element if block.element.tag == block.tag else block.element.parent
        )
        if is_heading:
            container = element.parent if element.parent.wraps_headings else element
            headings[container] = block.tag, match and (
                "comments" if has_qualifier else "replies"
            )
        elif (
            has_qualifier
            and element.parent
            and _is_byline(block)
            and not is_link(block)
        ):
            headings[element] = "h6", "replies"
    return headings


def wrap_reply_sections(page: Page) -> Page:
    """Wrap each reply heading, such as "3 comments", and its content in a named section."""
    headings = _find_headings(page.blocks)
    elements, sections = [], {}
    for element in page.elements:
        level, name = headings.get(element, (None, None))
        if level and level <= sections.get(element.parent, (level,))[0]:
            sections.pop(element.parent, None)
            if name:
                elements.append(
                    Element(element.parent, "section", (ElementName("id", (name,)),))
                )
                sections[element.parent] = level, elements[-1]
        if element.parent in sections:
            element.parent = sections[element.parent][1]
        elements.append(element)
    return Page(elements, page.blocks)


def _find_repeated_siblings(
    page: Page, stats: dict[Element, _SubtreeStats]
) -> list[list[Element]]:
    """Group prose containers by parent and structure."""
    groups = defaultdict(list)
    for element in page.elements:
        is_container = (
            element.tag in ("article", "div")
            or element.tag == "li"
            and len(element.holds) > 1
        )
        if is_container and stats[element].prose:
            groups[element.parent, element.tag, frozenset(element.holds)].append(
                element
            )
    return list(groups.values())


def _get_outermost_containers(
    siblings: list[Element], stats: dict[Element, _SubtreeStats]
) -> list[Element]:
    """Return the parent if ``siblings`` account for all of its prose, otherwise the siblings."""
    parent = siblings[0].parent
    return (
        [parent]
        if stats[parent].prose == sum(stats[el].prose for el in siblings)
        else siblings
    )


def _find_replies(
    page: Page, stats: dict[Element, _SubtreeStats], sibling_groups: list[list[Element]]
) -> set:
    """Find comments and teasers: siblings after the article text that all start with a byline."""
    blocks, replies = page.blocks, set()
    title_indices = [i for i, block in enumerate(blocks) if block.tag in ("h1", "h2")]
    title_index = next((i for i in title_indices if not is_link(blocks[i])), 0)
    prose_indices = [i for i in range(title_index, len(blocks)) if is_prose(blocks[i])]
    last_paragraphs = {
        blocks[i].element.parent: i for i in prose_indices if blocks[i].tag == "p"
    }
    for siblings in sibling_groups:
        first_blocks, start = [blocks[stats[el].first] for el in siblings], stats[
            siblings[0]
        ].first
        follows_article = (
            prose_indices
            and prose_indices[0] < start
            and last_paragraphs.get(siblings[0].parent, 0) < start
        )
        has_bylines = all(
            _is_byline(block) and not _NUMBERED_PART.fullmatch(block.text)
            for block in first_blocks
        )
        if (
            follows_article
            and has_bylines
            and (len(siblings) > 1 or is_link(first_blocks[0]))
        ):
            replies.update(_get_outermost_containers(siblings, stats))
    return replies


def _get_significant_names(element: Element) -> list[ElementName]:
    if element.tag in HEADINGS or element.parent.tag in HEADINGS:
        return []
    names = (
        name for name in element.names if _STATE_PREFIXES.isdisjoint(name.words[:1])
    )
    return [name for name in names if _STATE_SUFFIXES.isdisjoint(name.words[-1:])]


def _compute_boilerplate_score(
    element: Element,
    subtree: _SubtreeStats,
    has_repeats: bool,
    keywords: frozenset[str],
) -> float:
    """Score an element from 0 (content) to 1 (boilerplate), given the boilerplate ``keywords``."""
    names = _get_significant_names(element)
    words = {word for name in names for word in name.words}
    if subtree.main:
        return 0
    if {element.tag, *words} & _HEADER_WORDS & keywords:
        return 1
    if subtree.headline or any(name.words in _CONTENT_NAMES for name in names):
        return 0
    non_anchor_names = (
        name for name in names if (element.tag, name.attribute) != ("section", "id")
    )
    is_notice = any(
        not _NOTICE_WORDS.isdisjoint(name.words) for name in non_anchor_names
    )
    if element.tag == "form" or words & keywords or is_notice:
        return 1
    if words.isdisjoint(_TOPIC_WORDS) and words.isdisjoint(_NOTICE_WORDS):
        return 0
    is_section = element.tag in ("article", "section") or element.holds & HEADINGS
    if not is_section or has_repeats or not subtree.prose:
        return 1
    return min(max(subtree.linked / subtree.prose - 0.5, 0), 1)


def compute_element_weights(page: Page) -> dict[Element, float]:
    """Return each element's weight multiplier (at most 1), which applies to its whole subtree."""
    stats, (root, *elements) = _compute_subtree_stats(page), page.elements
    sibling_groups = _find_repeated_siblings(page, stats)
    replies = _find_replies(page, stats, sibling_groups)
    list_containers = {
        el.parent
        for group in sibling_groups
        if group[1:]
        for el in (group[0], *_get_outermost_containers(group, stats))
    }

    def compute_weights(keywords: frozenset[str]) -> tuple[dict[Element, float], bool]:
        """Return the weights and whether any prose retains full weight."""
        weights = {root: 1.0}
        content_tags = {root: frozenset()}
        is_penalized = {root: False}
        site_keywords = keywords | _HEADER_WORDS
        for element in elements:
            subtree = stats[element]
            ancestor_tags = content_tags[element.parent]
            has_article_name = any(
                not _ARTICLE_WORDS.isdisjoint(name.words) for name in element.names
            )
            is_content = has_article_name or element.tag in ("article", "main")
            content_tags[element] = (
                ancestor_tags | {element.tag} if is_content else ancestor_tags
            )
            active_keywords = keywords if content_tags[element] else site_keywords
            is_page_wrapper = (
                element.tag == "form" and subtree.size == len(page.blocks) > 2
            )
            score = (
                0
                if is_page_wrapper
                else _compute_boilerplate_score(
                    element, subtree, element in list_containers, active_keywords
                )
            )
            is_nested = (
                element.tag == "article"
                and "article" in ancestor_tags
                and not subtree.headline
            )
            is_reply = is_nested or element in replies
            weights[element] = _MARGIN_WEIGHT**score * (
                _REPLY_WEIGHT if is_reply else 1
            )
            is_penalized[element] = is_penalized[element.parent] or weights[element] < 1
        full_weight_blocks = (
            block for block in page.blocks if not is_penalized[block.element]
        )
        return weights, any(
            block.tag == "p" or is_prose(block) for block in full_weight_blocks
        )

    weights, retains_prose = compute_weights(_BOILERPLATE_WORDS | _LAYOUT_WORDS)
    return weights if retains_prose else compute_weights(_BOILERPLATE_WORDS)[0]
