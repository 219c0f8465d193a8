"""Main text extraction from web pages using tag-path ratios (Wu et al., 2013).

An article's blocks share a few tag paths that contain long, well-punctuated text, whereas the paths
of menus and teasers contain short text and links. Text length and punctuation counts are therefore
aggregated per path, smoothed, fused into one score and compared with a threshold. Element names,
landmarks and repeated subtrees only affect the weights; the scores alone decide what is kept. Pages
are processed independently, so extraction runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from grantscope.llm.documents import sanitize_text
from grantscope.llm.page_blocks import (
    HEADINGS,
    PLAIN_TEXT,
    REGION_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)
from grantscope.llm.page_weights import (
    LINK_DENSITY_THRESHOLD,
    PUNCTUATION,
    compute_element_weights,
    is_link,
    is_prose,
    wrap_reply_sections,
)

# Weight multipliers for text in links, under a headline, and inside content landmarks.
_LINK_WEIGHT, _HEADLINE_WEIGHT = 0.05, 6
_LANDMARK_WEIGHTS = {"article": 20, "main": 4}
# Added to every block's punctuation count so that unpunctuated text does not score 0.
_BASE_PUNCTUATION = 0.5
# An unnamed container is distinguished from its siblings by which of these tags it contains.
_SIGNIFICANT_TAGS = frozenset("br h1 h2 p".split())


@dataclass(eq=False, slots=True)
class _TagPath:
    """A path of elements from the root. Elements are equivalent if tag, names and weight match.

    Attributes:
        weight: The product of the element weights along the path.
        landmarks: The landmark tags (``article``, ``main``) on the path.
        family: The last element's alphabetic names, used to group related regions.
        region: The path of the innermost layout element. An article counts as one region.
        outer: The parent region of ``region``.
    """

    weight: float = 1.0
    landmarks: frozenset[str] = frozenset()
    family: frozenset[str] = frozenset()
    region: _TagPath | None = None
    outer: _TagPath | None = None

    def child(self, tag: str, names: tuple[str, ...], weight: float) -> _TagPath:
        """Return a new path that extends this one with a child element."""
        landmarks = self.landmarks | ({tag} & _LANDMARK_WEIGHTS.keys())
        family = frozenset(filter(str.isalpha, names)) - _SIGNIFICANT_TAGS
        path = _TagPath(
            self.weight * weight, landmarks, family, self.region, self.outer
        )
        is_layout = tag in REGION_TAGS or (tag == "td" and names) or not self.region
        if weight < 1 or (is_layout and "article" not in self.landmarks):
            path.region, path.outer = path, self.region
        return path


def _get_path_segment(element: Element) -> tuple[str, tuple[str, ...]]:
    """Return the tag and names that represent an element in a path.

    Numbers are kept only in class names, such as ``col-8``. A container that only structures body
    text is normalised to its semantic tag. This applies to a heading wrapper, an unnamed div of
    plain text, and a classless section next to a headline or paragraph.
    """
    tag = element.tag
    classes = [name for name in element.names if name.attribute == "class"]
    names = tuple(
        word
        for name in element.names
        for word in name.words
        if name in classes or word.isalpha()
    )
    if element.wraps_headings:
        return "hgroup", (tag, *names)
    if tag == "section" and not classes and element.parent.holds & {"h1", "p"}:
        return "details", (tag,)
    if names or tag not in ("div", "td"):
        return tag, () if tag in HEADINGS else names
    if tag == "div" and element.holds == {PLAIN_TEXT}:
        return "p", (tag,)
    return tag, tuple(sorted(element.holds & _SIGNIFICANT_TAGS))


def _build_tag_paths(page: Page) -> list[_TagPath]:
    """Return each block's tag path. A div that is a named div's only child shares its region."""
    cache, paths = {}, {None: _TagPath()}
    child_counts = Counter(element.parent for element in page.elements)
    child_counts.update(block.element for block in page.blocks)
    for element, weight in compute_element_weights(page).items():
        (tag, names), parent, parent_path = (
            _get_path_segment(element),
            element.parent,
            paths[element.parent],
        )
        is_wrapper = (
            tag == "div" == parent.tag and parent.names and child_counts[parent] == 1
        )
        segment = ("span" if is_wrapper else tag), names, weight
        if (parent_path, segment) not in cache:
            cache[parent_path, segment] = parent_path.child(*segment)
        paths[element] = cache[parent_path, segment]
    return [paths[block.element] for block in page.blocks]


def _factorize(items: list[Hashable]) -> np.ndarray:
    codes: dict[Hashable, int] = {}
    return np.array([codes.setdefault(item, len(codes)) for item in items])


def _find_headline_regions(
    blocks: list[Block], paths: list[_TagPath]
) -> dict[_TagPath, int]:
    """Map each region under a headline to the block index of that headline.

    A headline is an ``h1``. An ``h2`` also counts if the only ``h1`` is the site name, meaning a
    link or a down-weighted block. A headline applies to its own region. If that region has no
    prose, it also applies to the child regions, or else to the next sibling region.
    """
    max_weight = max(path.weight for path in paths)
    candidates = [
        (idx, path) for idx, path in enumerate(paths) if path.weight == max_weight
    ]
    has_title = any(
        blocks[i].tag == "h1" and not is_link(blocks[i]) for i, _ in candidates
    )
    headline_tags = ("h1",) if has_title else ("h1", "h2")
    prose_regions = {path.region for idx, path in candidates if is_prose(blocks[idx])}
    headlines = {}
    headline_idx = None
    active = None
    previous = None
    for idx, path in candidates:
        tag = blocks[idx].tag
        is_next = active and previous is active and path.outer is active.outer
        if (
            active
            and active not in prose_regions
            and (path.outer is active or is_next)
            and tag != "h1"
        ):
            headlines.setdefault(path.region, headline_idx)
        elif tag in headline_tags:
            headline_idx, active = idx, path.region
            headlines.setdefault(active, idx)
        previous = path.region
    return headlines


def _compute_path_ratios(
    blocks: list[Block], paths: list[_TagPath], headlines: dict
) -> np.ndarray:
    """Return the total and mean weighted length and punctuation count of each block's path."""
    path_ids = _factorize(paths)
    totals = np.zeros((path_ids.max() + 1, 2))
    for block, path, path_id in zip(blocks, paths, path_ids):
        weight = path.weight * (1 - (1 - _LINK_WEIGHT) * block.link_share)
        weight *= _HEADLINE_WEIGHT if path.region in headlines else 1
        for landmark in path.landmarks:
            weight *= _LANDMARK_WEIGHTS[landmark]
        totals[path_id, 0] += weight * len(block.text)
        totals[path_id, 1] += weight * (
            len(PUNCTUATION.findall(block.text)) + _BASE_PUNCTUATION
        )
    return np.hstack([totals, totals / np.bincount(path_ids)[:, None]])[path_ids]


def _fuse_ratios(ratios: np.ndarray) -> np.ndarray:
    return (ratios ** (1 / ratios.shape[1])).prod(axis=1)


def _smooth_ratios(
    blocks: list[Block], paths: list[_TagPath], ratios: np.ndarray, headlines: dict
) -> np.ndarray:
    """Propagate an article's high ratios to its low-scoring blocks, such as headings and lists.

    Each block takes the maximum ratios of its region, and regions of the same family under the same
    headline are merged. Blocks between the top region's headline (or first block) and its last
    block also take that region's ratios, scaled down if their weight is lower. Link lists are not
    smoothed unless they are part of the body text.
    """
    prose_mask = np.array([is_prose(block) for block in blocks])
    merge_keys = {
        region: (headlines[region], region.outer, region.family)
        for idx in np.flatnonzero(prose_mask)
        if (region := paths[idx].region) in headlines
    }
    region_ids = _factorize(
        [merge_keys.get(path.region, path.region) for path in paths]
    )
    max_ratios = np.zeros((region_ids.max() + 1, ratios.shape[1]))
    np.maximum.at(max_ratios, region_ids, ratios)
    in_top_region = region_ids == _fuse_ratios(max_ratios).argmax()
    first, last = np.flatnonzero(in_top_region)[[0, -1]]
    span = slice(min(first, headlines.get(paths[first].region, first)), last)
    weights = np.array([path.weight for path in paths[span]])
    relative_weights = np.minimum(weights, paths[last].weight) / (
        paths[last].weight or 1
    )
    smoothed = max_ratios[region_ids]
    smoothed[span] = np.maximum(
        smoothed[span], np.outer(relative_weights, smoothed[last])
    )

    path_ids = _factorize(paths)
    prose_cumsum = np.cumsum(prose_mask & in_top_region)
    link_density = [
        0 if block.tag in HEADINGS else block.link_share for block in blocks
    ]
    is_link_list = (
        np.bincount(path_ids, link_density) / np.bincount(path_ids)
        > LINK_DENSITY_THRESHOLD
    )[path_ids]
    is_text = np.array([block.tag not in REGION_TAGS for block in blocks])
    in_body = is_text & (prose_cumsum > 0) & (prose_cumsum < prose_cumsum[-1])
    return np.where((is_link_list & ~in_body)[:, None], ratios, smoothed)


def _extract_article(html: str, threshold: float) -> str:
    page = wrap_reply_sections(parse_page(html))
    if not (blocks := page.blocks):
        return ""
    paths = _build_tag_paths(page)
    headlines = _find_headline_regions(blocks, paths)
    path_ids = _factorize(paths)
    ratios = _smooth_ratios(
        blocks, paths, _compute_path_ratios(blocks, paths, headlines), headlines
    )
    scores = np.zeros(path_ids.max() + 1)
    np.maximum.at(scores, path_ids, _fuse_ratios(ratios))
    # Floor the top score at that of one plain character, so an ad-only page yields no article.
    selected = scores >= threshold * max(scores.max(), _BASE_PUNCTUATION**0.5)
    return "\n".join(
        block.text for block, path_id in zip(blocks, path_ids) if selected[path_id]
    )


def extract_main_text(html: Column, threshold: float = 0.75) -> Column:
    """Extract the article text from a full HTML page, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Blocks are kept if their path scores at least ``threshold`` times the page's top score, so tied
    paths are all included. Null and empty pages, and pages with no readable text, return an empty
    string. There is no limit on page length or nesting depth. Pages are processed independently, so
    duplicate rows produce identical text and empty input produces no rows.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article(page.as_py(), threshold) for page in pages], pa.string()
        )

    return extract(sanitize_text(html))
