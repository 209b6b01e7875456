"""Detect boilerplate lines around an article from markup, labels and repeated structure."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from shiftline.llm.html_lines import HEADINGS, Element, TextLine
from shiftline.llm.runtime import lengths_to_offsets

_MIN_NON_LINK_RATIO = 0.35
_MAX_BYLINE_LENGTH = 60
_CONTAINER_LINE_THRESHOLD = 3
_NON_WRAPPER_TAGS = ("nav", "header", "footer", "aside")
_ENTRY_TAGS = ("article", "div", "li")
# Fraction of the page text that an element flagged as boilerplate needs to count as a wrapper.
_SHARE_WITH_HEADLINE = 0.5
_SHARE_WITHOUT_HEADLINE = 0.8

# Labels that precede adverts, comments and teasers, in English, German, French and Spanish.
_ADVERT_LABEL = re.compile(
    r"(?i)advertisement|sponsored( content)?|anzeige|publicité|publicidad"
)
_APPENDIX_LABEL = re.compile(
    r"(?i)(\d+ )?((readers?'?|user) )?(comments?|replies|kommentare?|commentaires?|comentarios?)"
    r"( ?\(\d+\))?:?|\d+ responses?|leave a (comment|reply)|related (articles|posts|stories)"
)


def eligible_lines(
    lines: Sequence[TextLine], elements: Sequence[Element]
) -> np.ndarray:
    """Return a line mask that excludes link lists and boilerplate found by tag, name or label."""
    eligible = np.array(
        [not (_is_link_list(line) or _is_advert(line)) for line in lines], bool
    )
    for span in _find_labelled_appendices(lines):
        eligible[span] = False
    wrapper_candidates = []
    for element in elements:
        if element.furniture and _may_wrap_article(element):
            wrapper_candidates.append(element)
        elif element.furniture:
            eligible[element.span] = False
    for element in (
        _find_non_wrappers(wrapper_candidates, lines, eligible)
        if wrapper_candidates
        else ()
    ):
        eligible[element.span] = False
    return eligible


def thread_lines(lines: Sequence[TextLine], elements: Sequence[Element]) -> np.ndarray:
    """Return a mask of comment and teaser lines: similar siblings that each start with a byline."""
    siblings = defaultdict(list)
    in_thread = np.zeros(len(lines), bool)
    for element in elements:
        if element.tag in _ENTRY_TAGS and element.end_line - element.first_line > 1:
            siblings[element.parent, element.path].append(element)
    for entries in siblings.values():
        if len(entries) > 1 and all(
            _is_thread_entry(entry, lines[entry.first_line]) for entry in entries
        ):
            for entry in entries:
                in_thread[entry.span] = True
    return in_thread


def _is_paragraph_or_heading(line: TextLine) -> bool:
    return line.element.tag == "p" or line.element.tag in HEADINGS


def _is_link_list(line: TextLine) -> bool:
    return not _is_paragraph_or_heading(
        line
    ) and line.n_plain < _MIN_NON_LINK_RATIO * len(line.text)


def _is_advert(line: TextLine) -> bool:
    return line.element.tag == "div" and bool(_ADVERT_LABEL.fullmatch(line.text))


def _may_wrap_article(element: Element) -> bool:
    is_large_wrapper = (
        element.named_as_wrapper
        and element.end_line - element.first_line > _CONTAINER_LINE_THRESHOLD
    )
    return element.tag not in _NON_WRAPPER_TAGS and (
        element.has_headline or is_large_wrapper
    )


def _find_non_wrappers(
    candidates: Sequence[Element], lines: Sequence[TextLine], eligible: np.ndarray
) -> list[Element]:
    """Return the ``candidates`` that have too little text or are outside the marked-up article."""
    non_link_lengths = np.array([line.n_plain for line in lines], int)
    in_article = np.array([_declares_article(line.element) for line in lines], bool)
    prefix_sums = np.stack(
        [
            lengths_to_offsets(eligible * values)
            for values in (1, non_link_lengths, in_article)
        ],
        axis=1,
    )
    (_, eligible_chars, total_article_lines), total_chars = (
        prefix_sums[-1],
        non_link_lengths.sum(),
    )

    def wraps_article(element: Element) -> bool:
        n_lines, n_chars, n_article_lines = (
            prefix_sums[element.end_line] - prefix_sums[element.first_line]
        )
        page_chars = (
            eligible_chars if n_lines > _CONTAINER_LINE_THRESHOLD else total_chars
        )
        if element.has_headline:
            return n_chars > _SHARE_WITH_HEADLINE * page_chars
        return (
            n_chars > _SHARE_WITHOUT_HEADLINE * page_chars
            and n_article_lines == total_article_lines
        )

    return [element for element in candidates if not wraps_article(element)]


def _declares_article(element: Element) -> bool:
    return bool(element.article) or element.in_main or element.tag == "h1"


def _find_labelled_appendices(lines: Sequence[TextLine]) -> Iterator[slice]:
    """Yield spans covering a heading such as "3 comments" and the later blocks in its container.

    A span ends at the next sibling paragraph or heading, which preserves article sections that
    happen to have such a title.
    """
    end = 0
    for start, line in enumerate(lines):
        heading = line.element
        is_label = heading.tag in HEADINGS and _APPENDIX_LABEL.fullmatch(line.text)
        if is_label and heading.tag != "h1" and start >= end:
            end = start + 1
            container_end = heading.holder().end_line
            while end < container_end and not _is_sibling_prose(heading, lines[end]):
                end += 1
            if end > start + 1:
                yield slice(start, end)


def _is_sibling_prose(heading: Element, line: TextLine) -> bool:
    return _is_paragraph_or_heading(line) and line.element.parent is heading.parent


def _is_thread_entry(element: Element, first_line: TextLine) -> bool:
    has_date_or_link = first_line.is_dated or first_line.n_plain < len(first_line.text)
    is_byline = (
        first_line.element.tag not in HEADINGS
        and len(first_line.text) <= _MAX_BYLINE_LENGTH
    )
    return (
        has_date_or_link
        and (is_byline or element.tag == "article")
        and not element.has_headline
    )
