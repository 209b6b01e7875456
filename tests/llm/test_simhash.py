"""Tests for SimHash fingerprints and connected components against brute-force references."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from shiftline.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    shard_masks,
    find_simhash_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_components,
    generate_prose,
    words_of,
)


def plain_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


def test_fingerprints_and_components_match_brute_force(spark):
    long_text = generate_prose(1500, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A B c  d",
        "a b c d e",
        *(generate_prose(60, i) for i in range(1, 30)),
    ]
    texts += [f"{long_text} {generate_prose(n, n)}" for n in range(0, 200, 8)] + [
        long_text
    ] * 20
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    expected = reference_components(
        range(len(texts)),
        (
            (a, b)
            for a, b in pairs
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ),
    )
    rows = (
        find_simhash_duplicates(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % (1 << 64) for row in rows] == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert len(set(expected.values())) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("tile_rows", "shard_rows"), [(7, 10_000), (10_000, 10_000), (2, 20)]
)
def test_components_are_independent_of_tile_and_shard_size(
    spark, tile_rows, shard_rows
):
    rng = random.Random(1)
    fingerprints = [0, -1, *(rng.getrandbits(64) - (1 << 63) for _ in range(60))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = set(fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = link_similar_fingerprints(
        fingerprints_df, 4, tile_rows, shard_rows
    ).collect()
    similar_pairs = (
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4])
@pytest.mark.parametrize("n_shards", [1, 100, 10**5, 10**8])
def test_fingerprints_within_max_distance_match_on_at_least_one_mask(
    n_shards, max_distance
):
    bit_flips = combinations([1 << bit for bit in range(64)], max_distance)
    differences = np.fromiter(map(sum, bit_flips), np.uint64).view(np.int64)
    mask_matches = [
        differences & mask == 0 for mask in shard_masks(n_shards, max_distance)
    ]
    assert np.any(mask_matches, axis=0).all()


def test_masks_are_few_and_have_enough_bits_to_cover_all_shards():
    assert shard_masks(5, 4) == [0]
    for n_shards, n_masks in [(100, 5), (10**5, 15), (10**7, 35)]:
        masks = shard_masks(n_shards, 4)
        assert len(masks) == n_masks
        assert all(2 ** hamming_distance(mask, 0) > n_shards for mask in masks)


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    fingerprints = [(1 << a | 1 << b,) for a, b in combinations(range(60), 2)]
    edges_df = link_similar_fingerprints(
        spark.createDataFrame(fingerprints, "fingerprint bigint")
    )
    assert edges_df.count() == len(fingerprints) - 1


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, ["a b", "A  b", None, "", "other words"])
    docs_df = docs_df.union(docs_df).union(docs_df.withColumn("doc_id", lit(None)))
    deduped_df = drop_near_duplicates(docs_df.withColumn("fingerprint", lit("mine")))
    assert sorted((row.doc_id, row.fingerprint) for row in deduped_df.collect()) == [
        (0, "mine"),
        (2, "mine"),
        (4, "mine"),
    ]


def test_keeps_one_row_for_component_with_only_null_ids(spark):
    text_with_id = generate_prose(60, 1)
    unique_text = generate_prose(60, 2)
    original = generate_prose(1500, 0)
    variants = (f"{original} {generate_prose(n, n)}" for n in range(1, 200))
    original_fp = plain_fingerprint(original)
    near_dup = next(
        text
        for text in variants
        if 0 < hamming_distance(plain_fingerprint(text), original_fp) <= 4
    )
    rows = [
        (7, text_with_id),
        *(
            (None, text)
            for text in [
                text_with_id,
                unique_text,
                original,
                near_dup,
                near_dup,
                None,
                "",
            ]
        ),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    representative = min(
        original, near_dup, key=lambda text: hashlib.sha256(text.encode()).hexdigest()
    )
    actual = Counter((row.doc_id, row.text or "") for row in deduped_df.collect())
    assert actual == Counter(
        [(7, text_with_id), (None, unique_text), (None, representative), (None, "")]
    )
