"""PII regexes: strict patterns for definite matches and loose patterns for candidate generation.

All patterns run in linear time, even on megabytes of letters or digits.
"""

import re
import string
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Text that does not match this pattern contains no strict spans or candidates.
PREFILTER_PATTERN = (
    r"[0-9@]|:[A-Fa-f]*:|(?i:[\[({ ]dot[\])} ]|[\[({](?:at|\.)[\])}]| at [^\s.]+\.\S)"
)

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_LOOSE_DOMAIN = re.compile(
    rf"(?:@ ?|[\[({{]at[\])}}] ?| at )[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}",
    re.IGNORECASE,
)
_LOOSE_LOCAL_PART = re.compile(
    rf"(?<!\w)\w[\w%+'-]*+(?:{_DOT}[\w%+'-]++)*+ ?\Z", re.IGNORECASE
)
_LOOSE_IPV4 = re.compile(
    r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|[\[(]\.[\])])[0-9]{1,3}+){3}"
)
_LOOSE_IPV6 = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])"
)
_NUMBER_RUN = re.compile(r"[0-9+(](?:[ ().\-/+]{0,2}+[0-9])++\)?")
_NUMBER_PART = re.compile(r"[+(]*+[0-9](?:[^ ]*[0-9])?")
_MAX_NUMBER_PARTS = 7


class Span(NamedTuple):
    """A PII match or candidate: its kind and its code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of ``text``."""
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled_sum = sum(2 * int(digit) - 9 * (digit > "4") for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_octet(digits: str) -> bool:
    """Return whether ``digits`` is a number of at most 255. Accepts strings of any length."""
    return int(digits.lstrip("0")[:4] or 0) <= 255


def strict_spans(text: str) -> Iterator[Span]:
    """Yield well-formed PII spans: the leftmost matches of each kind that pass validation."""
    last_end = 0
    for match in _DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, match.start()) + 1)
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        if start < match.start():
            last_end = match.end()
            yield Span("email", start, last_end)
    for match in _IP.finditer(text):
        if all(map(is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 12 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    for match in _LOOSE_DOMAIN.finditer(text):
        if local_part := _LOOSE_LOCAL_PART.search(
            text, max(match.start() - 80, 0), match.start()
        ):
            yield Span("email", local_part.start(), match.end())
    for pattern in (_LOOSE_IPV4, _LOOSE_IPV6) if ":" in text else (_LOOSE_IPV4,):
        yield from (Span("ip", *match.span()) for match in pattern.finditer(text))
    for run in _NUMBER_RUN.finditer(text):
        yield from _number_candidates(text, *run.span())


def _number_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield phone and card candidates from a sliding window over the parts of a numeric run.

    A run may contain several adjacent numbers, so any short sequence of parts could be one.
    """
    window: deque[tuple[int, int]] = deque(maxlen=_MAX_NUMBER_PARTS)
    for part in _NUMBER_PART.finditer(text, start, end):
        window.appendleft((part.start(), len(extract_digits(part[0]))))
        n_digits = 0
        for span_start, n_part_digits in window:
            n_digits += n_part_digits
            if 7 <= n_digits <= 16:
                yield Span("phone", span_start, part.end())
            if 12 <= n_digits <= 19:
                yield Span("card", span_start, part.end())
