"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

from shiftline.llm.pii import THRESHOLD, find_pii, redact_pii
from shiftline.llm.pii_examples import generate_synthetic_examples
from shiftline.llm.pii_model import default_pii_model, fit_pii_model
from shiftline.llm.pii_patterns import PREFILTER_PATTERN, candidate_spans, strict_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in "0123456789"]

    def is_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_strict_spans_match_reference_implementation():
    rng, n_spans = random.Random(0), 0
    fragments = [
        *"a@@...  -+(é",
        "b.c",
        "1",
        "25",
        "256",
        "000",
        "4111",
        "1111",
        "1.1",
        "+1",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        assert list(strict_spans(text)) == reference_pii_spans(text), text
        n_spans += len(reference_pii_spans(text))
    assert n_spans > 2000


def test_prefilter_matches_every_text_with_strict_or_candidate_spans():
    rng = random.Random(0)
    words = [
        "ann",
        "Zoë",
        "日本",
        "a-b",
        "_",
        "٣",
        "fe",
        "x" * 63,
        "192",
        "5550143",
        "",
    ]
    separators = [
        " at ",
        " AT ",
        "@",
        "[at]",
        " (At) ",
        "{at}",
        " dot ",
        "[DOT]",
        " {dot} ",
    ]
    separators += [".", "[.]", " (.) ", "{.}", ":", "::", " ", "\n"]
    texts = [
        "".join(
            rng.choice(separators if i % 2 else words)
            for i in range(rng.choice([5, 7]))
        )
        for _ in range(30_000)
    ]
    texts_with_spans = [
        text for text in texts if [*strict_spans(text), *candidate_spans(text)]
    ]
    matches = pc.match_substring_regex(texts_with_spans, PREFILTER_PATTERN).to_pylist()
    assert len(texts_with_spans) > 5000
    assert [
        text for text, matched in zip(texts_with_spans, matches) if not matched
    ] == []


def test_scores_obfuscated_email_without_other_pii_signals(spark):
    texts = ["ann at example[.]org", "ann at example.org", "zoë AT bücher (.) example"]
    rows = (
        find_pii(create_documents_df(spark, texts), threshold=0)
        .orderBy("doc_id")
        .collect()
    )
    spans = [[(f.kind, f.start, f.end) for f in row.pii] for row in rows]
    assert spans == [[("email", 0, len(text))] for text in texts]


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "@a.", "+1 ", "1.", ":", "a at ", "("]
)
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    text = unit * 100_000
    assert len([*strict_spans(text), *candidate_spans(text)]) <= len(text)


def test_model_is_accurate_and_calibrated_on_unseen_examples():
    examples = list(generate_synthetic_examples(2000, seed=99))
    candidates = [
        (text, span) for text, _ in examples for span in candidate_spans(text)
    ]
    labels = np.array(
        [span in spans for text, spans in examples for span in candidate_spans(text)]
    )
    probs = default_pii_model().chances(candidates)
    assert labels.sum() >= 0.99 * sum(len(spans) for _, spans in examples)
    assert np.mean(probs[labels] >= THRESHOLD) > 0.93
    assert np.mean(labels[probs >= THRESHOLD]) > 0.9
    assert probs.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_fit_rejects_examples_without_candidates():
    with pytest.raises(ValueError, match="no candidates"):
        fit_pii_model([("nothing here", [])])


REDACTIONS = {
    "😀 ann.9@mail.example.com, from 192.0.2.17.": "😀 [EMAIL], from [IP].",
    "pay 4111 1111 1111 1111 or ring +1 (202) 555-0143": "pay [CARD] or ring [PHONE]",
    "so 192.0.2.43 4111111111111111 it": "so [IP] [CARD] it",
    "overlapping 192.0.2.42 4111111111111111": "overlapping [IP]",
    "so +1 (202) 555-0143 4111111111111111 it": "so [PHONE] [CARD] it",
    "ask ann [at] example [dot] org today": "ask [EMAIL] today",
    "ask zoë.müller@example.org today": "ask [EMAIL] today",
    "try (202) 555-0143 or phone: 2025550143": "try [PHONE] or phone: [PHONE]",
    "from 2001:db8::8a2e:7334 today": "from [IP] today",
}
NON_PII_TEXTS = [
    "Licensed under the Example License, Version 2.0.",
    "on 2024-03-15 12:30:45 and 15.03.2024, in 1999-2004",
    "order 2025550143 cost 1 250 000 in all",
    "we met at noon.Then we left, see std::vector",
    generate_prose(40_000, 0),
    *EDGE_CASE_TEXTS,
]


def test_redacts_pii_without_false_positives(spark):
    docs_df = create_documents_df(
        spark,
        [*REDACTIONS, *NON_PII_TEXTS, f"{generate_prose(40_000, 0)} ann@example.com"],
    )
    redacted_df = redact_pii(docs_df).orderBy("doc_id")
    assert redacted_df.columns == docs_df.columns
    expected = [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
        f"{generate_prose(40_000, 0)} [EMAIL]",
    ]
    assert [row.text for row in redacted_df.collect()] == expected


def test_findings_use_code_point_offsets_and_flag_strict_matches(spark):
    docs_df = create_documents_df(spark, ["😀 a@b.cd (202) 555-0143", None]).withColumn(
        "pii", lit(1)
    )
    findings = [
        row.pii for row in find_pii(docs_df.union(docs_df)).orderBy("doc_id").collect()
    ]
    assert findings[0] == findings[1] and findings[2:] == [[], []]
    assert [(f.kind, f.start, f.end, f.strict) for f in findings[0]] == [
        ("email", 2, 8, True),
        ("phone", 9, 23, False),
    ]
