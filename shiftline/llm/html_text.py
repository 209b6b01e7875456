"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010). Per-line ratios
are smoothed with a Gaussian kernel, and two-means clustering sets the threshold between content
and boilerplate. Every run of content under the article's common ancestor is kept and expanded to
its container's boundaries, which preserves headings and short paragraphs.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftline.llm.html_furniture import eligible_lines, thread_lines
from shiftline.llm.html_lines import HEADINGS, PROSE, Element, TextLine, LineParser
from shiftline.llm.runtime import map_texts

SMOOTHING_LINES = 1.0

_RADIUS = 3
_KERNEL = np.exp(-0.5 * (np.arange(-_RADIUS, _RADIUS + 1) / SMOOTHING_LINES) ** 2)
_ROOT_TAGS = ("html", "body")
# Score multiplier applied once per signal: inside <article>, inside <main>, or after a headline.
_SIGNAL_WEIGHT = 4
_LINES_FROM_HEADLINE = 2
_THREAD_PENALTY_SIGNALS = 3
_MAX_HEADLINE_DISTANCE = 2 * _LINES_FROM_HEADLINE
# A container is a sidebar if its median line length is below this fraction of the article's.
_SIDEBAR_SHARE = 0.5


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the :func:`main_text` of each row. No rows are dropped."""
    text = map_texts(pages.sparkSession, _extract_main_text_batch, "string", html_col)
    return pages.withColumn(text_col, text)


def main_text(html: str | None) -> str:
    """Return the article text, one block per line, with whitespace collapsed and entities decoded.

    Returns an empty string for null or empty input and for pages without an article. Malformed or
    truncated markup is parsed on a best-effort basis.
    """
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    eligible = eligible_lines(parser.lines, parser.elements)
    if not eligible.any():
        return ""
    ratios = np.array([line.n_plain / max(line.n_tags, 1) for line in parser.lines])
    smoothed = smooth(np.log1p(ratios * eligible))
    threshold = min(two_means_threshold(smoothed), smoothed[eligible].max())
    in_thread = thread_lines(parser.lines, parser.elements)
    article_indices = _find_article_lines(
        parser.lines, eligible, eligible & (smoothed >= threshold), in_thread
    )
    selected_indices = _strip_appendices(
        parser.lines, [i for i in article_indices if eligible[i]], in_thread
    )
    return "\n".join(parser.lines[i].text for i in selected_indices)


def smooth(values: np.ndarray) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, zero-padding both ends."""
    return np.convolve(values, _KERNEL / _KERNEL.sum())[_RADIUS:-_RADIUS]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper two-means cluster, with the lower centroid fixed at zero."""
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(
        1, len(descending) + 1
    )
    return descending[explained_sum_squares.argmax()]


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def _find_article_lines(
    lines: Sequence[TextLine],
    eligible: np.ndarray,
    is_content: np.ndarray,
    in_thread: np.ndarray,
) -> Sequence[int]:
    """Return the article's line indices, including content split across several containers."""
    containers = [line.element.holder() for line in lines]
    headlines = [
        i for i, line in enumerate(lines) if line.element.tag == "h1" and eligible[i]
    ]
    best_container = _find_best_container(
        lines, containers, headlines, is_content, in_thread
    )
    has_main_headline = best_container.in_main and any(
        lines[i].element.in_main for i in headlines
    )
    if best_container.article and (
        best_container.article.has_headline or not has_main_headline
    ):
        return range(best_container.article.first_line, best_container.article.end_line)

    is_heading = np.array([line.element.tag in HEADINGS for line in lines])
    in_run = is_content & ~in_thread & ~is_heading
    content_headlines = [
        i
        for i, next_headline in pairwise([*headlines, len(lines)])
        if in_run[i : min(next_headline, i + 1 + _MAX_HEADLINE_DISTANCE)].any()
    ]
    best_indices = [
        i
        for i in np.flatnonzero(is_content).tolist()
        if containers[i] is best_container
    ]
    in_run[best_indices] = True
    ancestor = _find_common_ancestor(
        best_container,
        max(
            (i for i in content_headlines if i <= best_indices[0]),
            default=best_indices[0],
        ),
    )
    article_containers = _parts(lines, containers, in_run, best_container, ancestor)
    selected_indices = [
        i
        for i in range(ancestor.first_line, len(lines))
        if eligible[i]
        and (
            containers[i] in article_containers
            or (
                best_container.article
                and containers[i].article is best_container.article
            )
        )
        and (
            is_content[i]
            or lines[i].element.tag in PROSE
            or not _is_outer_container(containers[i], best_container)
        )
    ]

    start, middle = selected_indices[0], best_indices[len(best_indices) // 2]
    if nearby_headlines := [
        i for i in headlines if start - _MAX_HEADLINE_DISTANCE <= i <= middle
    ]:
        start = min(
            (
                i
                for i in {*nearby_headlines} & {*content_headlines}
                if i >= ancestor.first_line
            ),
            default=nearby_headlines[-1],
        )
        if containers[start].tag not in _ROOT_TAGS:
            start = next(
                (i for i in range(containers[start].first_line, start) if in_run[i]),
                start,
            )
    # Drop threads between article parts, but treat them as prose if the parts share a DOM path.
    keep_mask = ~in_thread
    indices_by_path = defaultdict(list)
    keep_mask[selected_indices] = True
    for i in selected_indices:
        if not is_heading[i] or containers[i] is best_container:
            indices_by_path[containers[i].path].append(i)
    for indices in indices_by_path.values():
        keep_mask[indices[0] : indices[-1]] = True
    return [
        i
        for i in range(start, selected_indices[-1] + 1)
        if keep_mask[i] or i < selected_indices[0]
    ]


def _find_best_container(
    lines: Sequence[TextLine],
    containers: Sequence[Element],
    headlines: Sequence[int],
    is_content: np.ndarray,
    in_thread: np.ndarray,
) -> Element:
    """Return the container most likely to hold article content."""
    after_headline = {
        container
        for i in headlines
        for container in containers[i + 1 : i + 1 + _LINES_FROM_HEADLINE]
    }
    scores, line_counts = Counter(), Counter()
    for i in np.flatnonzero(is_content).tolist():
        signals = (
            bool(containers[i].article)
            + containers[i].in_main
            + (containers[i] in after_headline)
        )
        # Several content lines after an <h1> indicate a headline rather than the site name.
        signals += (
            containers[i] in after_headline
            and line_counts[containers[i]] >= _LINES_FROM_HEADLINE
        )
        signals -= _THREAD_PENALTY_SIGNALS if in_thread[i] else 0
        scores[containers[i]] += lines[i].n_plain * _SIGNAL_WEIGHT**signals
        line_counts[containers[i]] += 1
    return max(scores, key=scores.get)


def _find_common_ancestor(best_container: Element, start_line: int) -> Element:
    """Return the main or top-level element that encloses the article.

    It must contain ``best_container``, a headline and ``start_line``. Falls back to the root.
    """
    ancestor = best_container
    while ancestor.parent:
        is_outermost = ancestor.parent.tag in _ROOT_TAGS or (
            ancestor.in_main and not ancestor.parent.in_main
        )
        if is_outermost and ancestor.has_headline and ancestor.first_line <= start_line:
            break
        ancestor = ancestor.parent
    return ancestor


def _parts(
    lines: Sequence[TextLine],
    containers: Sequence[Element],
    in_run: np.ndarray,
    best_container: Element,
    ancestor: Element,
) -> set[Element]:
    """Return content containers in ``ancestor``, plus later ones similar to ``best_container``."""
    runs = defaultdict(list)
    for i in range(
        ancestor.first_line, ancestor.end_line if ancestor.in_main else len(lines)
    ):
        if in_run[i]:
            runs[containers[i]].append(lines[i])
    inner_containers = set(containers[ancestor.span])
    if not runs.keys() - inner_containers:
        return set(runs)
    min_length = _SIDEBAR_SHARE * _median_line_length(runs[best_container])
    allow_wrapped_lines = _have_own_containers(runs[best_container], best_container)
    return {
        container
        for container, run in runs.items()
        if container in inner_containers
        or (
            _median_line_length(run) >= min_length
            and (allow_wrapped_lines or not _have_own_containers(run, container))
        )
    }


def _median_line_length(run: Sequence[TextLine]) -> float:
    return median(
        [line.n_plain for line in run if line.element.tag not in HEADINGS] or [0]
    )


def _have_own_containers(run: Sequence[TextLine], container: Element) -> bool:
    """Return whether each line has a wrapper div in ``container``, as comments and notices do."""
    return all(
        any(
            wrapper and wrapper is not container and wrapper.tag == "div"
            for wrapper in (element, element.parent)
        )
        and element is not container
        for element in (line.element for line in run)
    )


def _is_outer_container(container: Element, best_container: Element) -> bool:
    """Return whether ``container`` is the root or a non-article wrapper of ``best_container``.

    Text placed directly in such a container may be boilerplate.
    """
    encloses_best = (
        container.first_line <= best_container.first_line
        and best_container.end_line <= container.end_line
    )
    return container.tag in _ROOT_TAGS or (
        encloses_best and container is not best_container and not container.article
    )


def _strip_appendices(
    lines: Sequence[TextLine], indices: list[int], in_thread: np.ndarray
) -> list[int]:
    """Drop threads and orphaned headings that follow the last prose line in ``indices``."""

    def is_prose(i: int) -> bool:
        return not in_thread[i] and lines[i].element.tag not in HEADINGS

    last_prose_index = max(filter(is_prose, indices), default=len(lines))
    return [
        i
        for i in indices
        if i <= last_prose_index
        or (
            not in_thread[i]
            and lines[i].element.holder().first_line <= last_prose_index
        )
    ]
