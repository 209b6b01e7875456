"""Tests for recompression and substring deduplication against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shiftline.llm.recompression import (
    iter_stable_symbols,
    window_anchors,
    window_hashes,
)
from shiftline.llm.substrings import remove_repeated_passages
from shiftline.llm.words import Words, mix64, normalize_whitespace, word_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    words_of,
)


def reference_substring_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + j
            for i, ngram in enumerate(windows)
            if ngram in seen
            for j in range(window)
        }
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
        seen.update(windows)
    return deduplicated


def random_word_hashes(n_words: int, vocab_size: int) -> np.ndarray:
    return mix64(
        np.random.default_rng(vocab_size).integers(
            1, vocab_size + 1, n_words, np.uint64
        )
    )


def test_words_are_split_and_hashed_by_bytes():
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join("y" * n + suffix for n in range(45) for suffix in "aba"),
        "one",
    ]
    words = Words.of(pa.array(texts))
    expected = [w for text in texts for w in words_of(text)]
    assert [
        bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.names())))
        == len(set(expected))
        == len(set(words.names()))
    )


def test_spark_word_splitting_matches_reference(spark):
    df = create_documents_df(spark, EDGE_CASE_TEXTS).select(
        "text", word_count("text"), normalize_whitespace("text")
    )
    for text, count, normalized in df.collect():
        assert (count, normalized) == (len(words_of(text)), " ".join(words_of(text)))


@pytest.mark.parametrize("alphabet", [1, 2, 3, 20, 5000])
@pytest.mark.parametrize("window", [1, 2, 7, 50, 64])
def test_equal_windows_have_equal_anchors_regardless_of_context(alphabet, window):
    base = random_word_hashes(600, alphabet)
    rng = random.Random(window)
    spans = [(rng.randrange(500), rng.randrange(1, 140)) for _ in range(80)]
    word_hashes = np.concatenate(
        [base[start : start + length] for start, length in spans]
    )
    windows = [
        word_hashes[i : i + window].tobytes()
        for i in range(len(word_hashes) - window + 1)
    ]
    anchors = window_anchors(word_hashes, window)
    hashes = window_hashes(word_hashes, window)
    distinct_triples = set(zip(windows, anchors, hashes, strict=True))
    assert len(distinct_triples) == len(set(windows)) == len(set(hashes))
    assert window_anchors(word_hashes[100 : 100 + window], window).tolist() == [
        anchors[100]
    ]


def test_symbols_grow_long_and_anchors_are_sparse():
    word_hashes = random_word_hashes(20_000, 5000)
    assert (
        max(
            (s.end - s.start).max(initial=0)
            for s in iter_stable_symbols(word_hashes, 25)
        )
        >= 12
    )
    assert (
        np.count_nonzero(np.diff(window_anchors(word_hashes, 50)))
        < len(word_hashes) / 15
    )


def test_removes_only_repeats_of_at_least_fifty_words(spark):
    passage = words_of(generate_prose(120, 1))
    long_text = generate_prose(60_000, 2)
    texts = [
        f"{generate_prose(30, 3)} {' '.join(passage)} {generate_prose(30, 4)}",
        *(f"a{n} {' '.join(passage[5 : 5 + n])} z{n}" for n in (49, 50, 51)),
        "\n\t".join(passage),
        " ".join([*passage[:60], "EDITED", *passage[61:]]),
        " ".join(passage).upper(),
        f"{generate_prose(70, 5)} {generate_prose(70, 5)}",
        *("la " * n for n in (49, 200, 50, 300)),
        *("tick tock " * n for n in (40, 90)),
        long_text,
        f"start {long_text[50_000:]} end",
        *EDGE_CASE_TEXTS,
    ]
    result = (
        remove_repeated_passages(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [words_of(row.text) for row in result] == reference_substring_dedup(
        texts, 50
    )
    assert [row.n_removed for row in result[:8]] == [0, 0, 50, 51, 120, 119, 0, 0]
    assert [tuple(span) for span in result[5].removed] == [(0, 60), (61, 120)]
    assert [row.n_words for row in result] == [len(words_of(text)) for text in texts]
    assert all(
        row.text == text for row, text in zip(result, texts) if not row.n_removed
    )


def test_dense_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(90))) for _ in range(200)]
    result = remove_repeated_passages(
        create_documents_df(spark, texts + texts[:1] * 100), 14
    )
    actual = [words_of(row.text) for row in result.orderBy("doc_id").collect()]
    assert actual == reference_substring_dedup(texts + texts[:1] * 100, 14)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c", 7, 8),
        (1, "a b c", 7, 8),
        (None, "a b c", 7, 8),
        (2, "x\na b\nc d", 7, 8),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, n_removed int, start int"
    )
    result = remove_repeated_passages(docs, 3).select(
        "doc_id", "text", "n_removed", "start"
    )
    assert [tuple(row) for row in result.orderBy("doc_id").collect()] == [
        (None, "a b c", 0, 8),
        (1, "a b c", 0, 8),
        (1, "a b c", 0, 8),
        (2, "x\nd", 3, 8),
    ]
