"""Find and redact email addresses, IP addresses, card numbers and phone numbers.

Strict pattern matches are always reported. Loose patterns generate additional candidates:
spelt-out addresses, IPv6, national phone numbers and concatenated numbers. A boosted-tree model
scores each candidate on its format and context, and those whose calibrated probability meets a
threshold are added. Each text is processed independently, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shiftline.llm.pii_model import PiiModel, default_pii_model
from shiftline.llm.pii_patterns import (
    KINDS,
    PREFILTER_PATTERN,
    candidate_spans,
    strict_spans,
)
from shiftline.llm.runtime import map_texts

# Break-even probability when a false negative costs twice as much as a false positive.
THRESHOLD = 1 / 3

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, chance: double, strict: boolean>>"
)
_FINDING_FIELDS = {
    "kind": "string",
    "start": "int32",
    "end": "int32",
    "chance": "double",
    "strict": "bool",
}
_CANDIDATE_BATCH_SIZE = 4096


class Finding(NamedTuple):
    """A PII span detected by a ``strict`` pattern or by the model."""

    kind: str
    start: int
    end: int
    chance: float = 1.0
    strict: bool = True


def find_pii(
    docs: DataFrame,
    model: PiiModel | None = None,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``pii`` with each full text's :class:`Finding` list, sorted by start and kind.

    Offsets are in code points and end-exclusive. Null and empty texts produce an empty list.
    """
    finder = partial(_find_pii_batch, model or default_pii_model(), threshold)
    return docs.withColumn(
        "pii", map_texts(docs.sparkSession, finder, _FINDINGS_SCHEMA, text_col)
    )


def redact_pii(
    docs: DataFrame,
    model: PiiModel | None = None,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Replace the spans detected by :func:`find_pii` with placeholders such as ``[EMAIL]``.

    Overlapping spans use the first span's placeholder. Rows, other columns and nulls are preserved.
    """
    redactor = partial(_redact_batch, model or default_pii_model(), threshold)
    return docs.withColumn(
        text_col, map_texts(docs.sparkSession, redactor, "string", text_col)
    )


def _iter_findings(
    model: PiiModel, threshold: float, texts: pa.Array
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield (row index, text, findings) for each text that matches the prefilter."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    texts_by_row = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist()))
    candidates = (
        (row, span)
        for row, text in texts_by_row.items()
        for span in candidate_spans(text)
    )
    model_findings = defaultdict(list)
    for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
        probabilities = model.chances(
            [(texts_by_row[row], span) for row, span in batch]
        )
        for i in np.flatnonzero(probabilities >= threshold):
            row, span = batch[i]
            model_findings[row].append(Finding(*span, probabilities[i], strict=False))
    for row, text in texts_by_row.items():
        yield row, text, _resolve_overlaps(text, model_findings[row])


def _resolve_overlaps(text: str, model_findings: list[Finding]) -> list[Finding]:
    """Return all strict matches plus the model findings that cover additional text.

    Where model findings overlap, the one with the highest probability takes precedence.
    """
    findings = [Finding(*span) for span in strict_spans(text)]
    strict_mask, model_mask = np.zeros((2, len(text)), bool)
    for finding in findings:
        strict_mask[finding.start : finding.end] = True
    for finding in sorted(model_findings, key=lambda f: (-f.chance, f.start, -f.end)):
        char_range = slice(finding.start, finding.end)
        if not model_mask[char_range].any():
            model_mask[char_range] = True
            if not strict_mask[char_range].all():
                findings.append(finding)
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind), f.end))


def _find_pii_batch(model: PiiModel, threshold: float, texts: pa.Array) -> pa.Array:
    findings_by_row = {
        row: findings for row, _, findings in _iter_findings(model, threshold, texts)
    }
    return pa.array(
        [findings_by_row.get(row, []) for row in range(len(texts))],
        pa.list_(pa.struct(_FINDING_FIELDS)),
    )


def _redact_batch(model: PiiModel, threshold: float, texts: pa.Array) -> pa.Array:
    redacted_texts = [None] * len(texts)
    for row, text, findings in _iter_findings(model, threshold, texts):
        # Rescan, because redacting part of a long digit sequence can leave a new strict match.
        while findings:
            redacted_texts[row] = text = "".join(
                _replace_with_placeholders(text, findings)
            )
            findings = _resolve_overlaps(text, [])
    return pc.coalesce(pa.array(redacted_texts, texts.type), texts)


def _replace_with_placeholders(text: str, findings: Iterable[Finding]) -> Iterator[str]:
    cursor = 0
    for finding in findings:
        if finding.start >= cursor:
            yield f"{text[cursor : finding.start]}[{finding.kind.upper()}]"
        cursor = max(cursor, finding.end)
    yield text[cursor:]
