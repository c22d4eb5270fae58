"""Extract the main text of web pages using tag-path ratios (Wu et al. 2013, 2016).

The paragraphs of an article share one tag path and contain long, punctuated text; menus and notices have other paths
and do not. Text length and punctuation are therefore summed per path and fused into one score. Scores are smoothed
over the tree, so that headings and lists share the score of adjacent paragraphs, and then compared with a threshold.

Every path is scored. Markup hints (``<nav>``, ``class="ad"``, ``<article>``) only scale a score by a bounded factor,
so they are optional, and enough prose outweighs a misleading name.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.llm.frames import map_texts
from matchmill.llm.html_blocks import (
    CONTAINER_TAGS,
    FURNITURE,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    SUSPECT,
    UNMARKED,
    Run,
    TagPath,
    parse_page,
    text_of,
)

THRESHOLD = 0.5
# Decay factors applied when smoothing propagates a score into, or out of, a layout container.
INWARD, OUTWARD = 0.85, 0.3
# Weights for text penalized by a partial boilerplate name match, its position, or an explicit boilerplate marker.
DOUBTED, UNLIKELY, DISOWNED = 0.7, 0.3, 0.05
MIN_WEIGHT = DISOWNED**2
# Text weighted as boilerplate only counts if it reaches this weighted score, which takes a few paragraphs.
MIN_DISOWNED_SCORE = 3
_RECORD_TAGS = frozenset(["article", "div", "li"])
_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،।]")


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``page_id, url, text`` for each ``page_id, url, html`` row, without a shuffle.

    ``text`` comes from the paths that score at least ``threshold`` times the page's top score, in document order with
    one block per line. Character references are decoded and whitespace is collapsed. Tied paths are all kept.

    Null or empty HTML, or a page with only a little boilerplate, yields an empty string. Long pages are not truncated.
    Rows are processed independently, so ids and URLs may be null or duplicated. Other columns are ignored, regardless
    of name. Empty input returns no rows.
    """
    html_df = pages.select(
        "page_id", "url", F.make_valid_utf8(F.col("html").cast("string")).alias("html")
    )
    return map_texts(
        html_df, partial(_extract, threshold), "text string", column="html"
    )


def main_text(page: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page."""
    paths, blocks = parse_page(page)
    scores = score_paths(paths, blocks)
    cutoff = threshold * max(scores.values(), default=0)
    rejected = {path for path, score in scores.items() if score < cutoff or not score}
    return "\n".join(
        filter(
            None,
            (
                text_of(run for run in block if run.path not in rejected)
                for block in blocks
            ),
        )
    )


def score_paths(paths: list[TagPath], blocks: list[list[Run]]) -> dict[TagPath, float]:
    """Score each path that has text. Path statistics are updated in place, so the page must be freshly parsed."""
    for block in blocks:
        _count(block)
    record_counts = _count_records(paths)
    factors = _compute_markup_factors(paths)
    weights = _compute_path_weights(paths, record_counts, factors)

    def suppress_boilerplate(path: TagPath, score: float) -> float:
        return score if weights[path] > DISOWNED or score >= MIN_DISOWNED_SCORE else 0.0

    weighted = {
        path: suppress_boilerplate(
            path, _fused(path, record_counts[path]) * weights[path]
        )
        for path in paths
    }
    smoothed = _smooth_scores(paths, weighted, record_counts, factors)
    return {
        path: smoothed[path] * _link_density_factor(path)
        for path in paths
        if path.blocks
    }


def _extract(threshold: float, pages: pa.Array) -> dict:
    return {
        "text": pa.array(
            [main_text(page or "", threshold) for page in pages.to_pylist()],
            pa.string(),
        )
    }


def _count(block: list[Run]) -> None:
    """Add a block's text statistics to the totals of each path it spans."""
    runs_by_path = defaultdict(list)
    for run in block:
        runs_by_path[run.path].append(run)
    for path, runs in runs_by_path.items():
        if text := text_of(runs):
            path.blocks += 1
            path.length += len(text)
            path.punctuation += len(_PUNCTUATION.findall(text))
            path.linked += sum(len(text_of([run])) for run in runs if run.linked)


def _count_records(paths: list[TagPath]) -> dict[TagPath, int]:
    """Count the records that each path's text spans. A record is a repeated layout element with several parts.

    This structure is typical of user comments and teasers, but not of an article.
    """
    record_counts = {None: 1}
    for path in paths:
        part_counts = [
            path.blocks,
            *(child.elements for child in path.children.values()),
        ]
        is_record = (
            path.tag in _RECORD_TAGS
            and sum(count >= path.elements for count in part_counts) > 1
        )
        record_counts[path] = max(record_counts[path.parent], path.elements * is_record)
    return record_counts


def _fused(path: TagPath, record_count: int) -> float:
    """Return the geometric mean of a path's non-link text length and punctuation, each per record and per block."""
    if not path.blocks:
        return 0.0
    length = path.length - path.linked
    punctuation = path.punctuation + 1
    ratios = [
        total / count
        for total in (length, punctuation)
        for count in (min(record_count, path.blocks), path.blocks)
    ]
    return math.prod(ratios) ** 0.25


def _link_density_factor(path: TagPath) -> float:
    """Return 1 up to 50% link density, then fall linearly to 0. Headings are exempt, as they may be entirely links."""
    return (
        1.0
        if path.tag in HEADING_TAGS
        else min(1.0, 2 * (1 - path.linked / path.length))
    )


def _select_subtrees(
    paths: list[TagPath], predicate: Callable[[TagPath], bool]
) -> set[TagPath]:
    """Return the paths that match ``predicate``, and all their descendants."""
    selected = set()
    for path in paths:
        if path.parent in selected or predicate(path):
            selected.add(path)
    return selected


def _compute_markup_factors(paths: list[TagPath]) -> dict[TagPath, float]:
    """Compute the markup penalty for each path's last element. Marks on wrappers of most of the page are ignored."""
    subtree_lengths = Counter()
    h1_counts = Counter()
    content_hints = Counter()
    first_article = next((path for path in paths if path.tag == "article"), None)
    for path in reversed(paths):
        subtree_lengths[path] += path.length
        h1_counts[path] += path.tag == "h1"
        content_hints[path] += path.tag in ("h1", "main") or (
            path is first_article and path.elements == 1
        )
        for totals in (subtree_lengths, h1_counts, content_hints):
            totals[path.parent] += totals[path]
    in_article = _select_subtrees(paths, lambda path: path.tag == "article")
    in_main = _select_subtrees(paths, lambda path: path.tag == "main")

    def compute_factor(path: TagPath) -> float:
        wraps_page = (
            path.tag not in BOILERPLATE_TAGS
            and content_hints[path]
            and 2 * subtree_lengths[path] > subtree_lengths[paths[0]]
        )
        is_title = (path.tag == "header" or h1_counts[path]) and (
            path in in_article or path in in_main
        )
        is_header_extra = (
            path.parent.tag == "header"
            and path.tag not in HEADING_TAGS
            and not h1_counts[path]
        )
        is_comment = (
            path.tag == "article" and path.elements > 1 and path.parent in in_article
        )
        mark = (
            FURNITURE
            if is_header_extra or is_comment
            else UNMARKED if wraps_page or is_title else path.mark
        )
        return {UNMARKED: 1.0, SUSPECT: DOUBTED, FURNITURE: DISOWNED}[mark]

    return {paths[0]: 1.0} | {path: compute_factor(path) for path in paths[1:]}


def _compute_path_weights(
    paths: list[TagPath],
    record_counts: dict[TagPath, int],
    factors: dict[TagPath, float],
) -> dict[TagPath, float]:
    """Weight each path by the minimum markup factor of itself and its ancestors.

    Repeated records are penalized further, as are paths outside ``<article>``, ``<main>`` or the parent of an ``<h1>``.
    """
    weights = {}
    for path in paths:
        weights[path] = min(weights.get(path.parent, 1.0), factors[path])
    prose_lengths = {
        path: (path.length - path.linked) * (weights[path] > DISOWNED) for path in paths
    }
    h1_parents = {path.parent for path in paths if path.tag == "h1"}

    def penalize_outside(
        region: set[TagPath], penalty: float, min_length: float = 0
    ) -> None:
        if sum(prose_lengths[path] for path in region) > min_length:
            weights.update(
                {path: weights[path] * penalty for path in paths if path not in region}
            )

    for tag in ("article", "main"):
        content_paths = _select_subtrees(
            paths, {path for path in paths if path.tag == tag}.__contains__
        )
        penalize_outside(
            content_paths, DISOWNED if content_paths & h1_parents else UNLIKELY
        )
    # An <h1> with very little text around it is taken to be the site name, not the article headline.
    penalize_outside(
        _select_subtrees(paths, h1_parents.__contains__),
        UNLIKELY,
        max(prose_lengths.values()) / 4,
    )
    return {
        path: max(
            weights[path] * (UNLIKELY if record_counts[path] > 1 else 1), MIN_WEIGHT
        )
        for path in paths
    }


def _smooth_scores(
    paths: list[TagPath],
    scores: dict[TagPath, float],
    record_counts: dict[TagPath, int],
    factors: dict[TagPath, float],
) -> dict[TagPath, float]:
    """Propagate scores through the tree, raising each path to the highest decayed score that reaches it.

    Scores decay across layout containers, most of all records, but not across containers within an article. When
    propagating downward, each element's markup factor is also applied.
    """
    in_article, boundaries, scores = set(), set(), dict(scores)
    for path in paths[1:]:
        if path.parent.tag == "article" or path.parent in in_article:
            in_article.add(path)
        elif (path.tag in CONTAINER_TAGS and path.tag != "header") or (
            path.tag == "td" and path.children
        ):
            boundaries.add(path)
    for path in reversed(paths[1:]):
        scores[path.parent] = max(
            scores[path.parent], scores[path] * (OUTWARD if path in boundaries else 1)
        )
    for path in paths[1:]:
        inherited_score = scores[path.parent]
        if path in boundaries:
            inherited_score *= (
                OUTWARD if record_counts[path] > record_counts[path.parent] else INWARD
            )
        # A headline belongs with the text in an adjacent element, so it inherits the best sibling score.
        if path.tag == "h1":
            inherited_score = max(
                inherited_score,
                *(scores[sibling] for sibling in path.parent.children.values()),
            )
        scores[path] = max(scores[path], inherited_score * factors[path])
    return scores
