"""Tests for per-word tokenization, Simple-8b encoding, token files and sequence packing."""

import json
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, xxhash64
from tokenizers import Tokenizer

from shiftline.llm import simple8b, token_files
from shiftline.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from shiftline.llm.recipe import FILE_TOKENIZER, PACKING_TOKENIZER
from shiftline.llm.token_files import TokenFile, read_token_files, write_token_files
from shiftline.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(20_000, 0),
    *(generate_prose(n, n) for n in range(1, 200, 3)),
]


def read_tokenizer_definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


def encode_whole_texts(
    definition: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        (FILE_TOKENIZER, {}),
        (PACKING_TOKENIZER, {}),
        (FILE_TOKENIZER, {"add_prefix_space": True}),
    ],
)
def test_encoder_matches_whole_text_tokenization(name, changes):
    definition = json.loads(read_tokenizer_definition(name))
    definition["pre_tokenizer"] |= changes
    rng = random.Random(0)
    parts = [*"ab  \n\t.,'!1éΣİ́  　\u0085\x1c«—😀", "'s", "'ll", "<|endoftext|>"]
    texts = TEXTS + ["".join(rng.choices(parts, k=25)) for _ in range(3000)]
    encoder = TextEncoder(json.dumps(definition))
    expected = encode_whole_texts(json.dumps(definition), texts, 9)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:], 9)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.encode(pa.array([None, ""]), 9)[0].tolist() == [9, 9]


@pytest.mark.parametrize("most_bits", [0, 1, 3, 8, 16, 31, 60, 64])
@pytest.mark.parametrize("n_values", [0, 1, 239, 1024, 5000])
def test_simple8b_round_trips_each_block_at_any_bit_width(most_bits, n_values):
    rng = random.Random(most_bits)
    values = [rng.getrandbits(rng.randint(0, most_bits)) for _ in range(n_values)]
    values[::97] = [(1 << most_bits) - 1] * len(values[::97])
    words, block_offsets = simple8b.encode(np.array(values, np.uint64))
    assert simple8b.decode(words).tolist() == values
    for block, part in enumerate(np.split(words, block_offsets[1:])):
        assert (
            simple8b.decode(part).tolist() == values[1024 * block : 1024 * (block + 1)]
        )


def test_simple8b_uses_densest_packing():
    values = np.array([0] * 240 + [1 << 14, 2, 3, 4] + [(1 << 63) + 5], np.uint64)
    assert simple8b.encode(values)[0].tolist() == [
        0,
        12 << 60 | 4 << 45 | 3 << 30 | 2 << 15 | 1 << 14,
        1 << 60 | 8,
        15 << 60 | 5,
    ]


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    folder = tmp_path / "token files"
    tokenizer_path = resolve_tokenizer_path(FILE_TOKENIZER)
    docs = create_documents_df(spark, TEXTS).withColumn("ids", lit("mine"))
    docs = docs.union(docs.filter("doc_id = 0")).union(
        docs.withColumn("doc_id", lit(None))
    )
    write_token_files(docs, str(folder), tokenizer_path, 2, file_bytes=4000)
    files = sorted(folder.glob("*.s8b"))
    # Simulate a truncated file left by a failed task attempt.
    (folder / "tokens-000000-000-lost.s8b").write_bytes(files[0].read_bytes()[:-8])

    null_id_rows = docs.filter("doc_id IS NULL").orderBy(xxhash64("text")).collect()
    texts = [TEXTS[0], *TEXTS, *(row.text for row in null_id_rows)]
    expected = encode_whole_texts(read_tokenizer_definition(FILE_TOKENIZER), texts, 2)
    stored = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert len(files) > 3
    assert [row.doc_id for row in stored] == [
        0,
        *range(len(TEXTS)),
        *[None] * len(TEXTS),
    ]
    assert [unpack_token_ids(row.ids) for row in stored] == expected
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, expected))
    )
    with pytest.raises(ValueError, match="incomplete"):
        TokenFile(pa.OSFile(str(folder / "tokens-000000-000-lost.s8b")))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(folder), tokenizer_path, 2)


@pytest.mark.parametrize("doc_ids", [[None], [-(1 << 63), (1 << 63) - 1, None, None]])
def test_documents_with_null_ids_are_written_last(spark, tmp_path, doc_ids):
    rows = [(doc_id, "some words") for doc_id in reversed(doc_ids)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    write_token_files(docs, str(tmp_path), resolve_tokenizer_path(FILE_TOKENIZER), 2)
    (ids,) = encode_whole_texts(
        read_tokenizer_definition(FILE_TOKENIZER), ["some words"], 2
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id, row.start, unpack_token_ids(row.ids)) for row in stored] == [
        (doc_id, i * len(ids), ids) for i, doc_id in enumerate(doc_ids)
    ]


def test_reader_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    def write_then_fail_once(*args):
        yield from token_files._write_files(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_files, "_write_files", write_then_fail_once)
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    write_token_files(docs, str(tmp_path), resolve_tokenizer_path(FILE_TOKENIZER), 2)
    n_manifest_entries = spark.read.parquet(str(tmp_path / "manifest")).count()
    assert len(list(tmp_path.glob("*.s8b"))) == 2 * n_manifest_entries
    assert read_token_files(spark, str(tmp_path)).count() == len(EDGE_CASE_TEXTS)


def test_best_two_fit_swaps_smallest_document_for_better_fitting_pair():
    bins, offsets = best_two_fit(np.array([5, 4, 3, 3, 3, 2]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1, 1, 0], [0, 0, 5, 4, 7, 8])


@pytest.mark.parametrize("typical", [5, 700, 1500])
def test_packing_is_gapless_and_near_the_lower_bound(typical):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(typical), 0.9, 5000).astype(int)
        % 4096
        + 1
    )
    bins, offsets = best_two_fit(lengths, 4096)
    bin_sizes = defaultdict(int)
    for bin_id, offset, length in sorted(zip(bins, offsets, lengths)):
        assert offset == bin_sizes[bin_id] and offset + length <= 4096
        bin_sizes[bin_id] += length
    assert len(bin_sizes) <= 1.005 * lengths.sum() / 4096 + 1


def test_packed_sequences_contain_all_document_pieces(spark):
    docs = create_documents_df(spark, TEXTS)
    pieces = tokenize_into_pieces(
        docs.union(docs), resolve_tokenizer_path(PACKING_TOKENIZER), 1, capacity=128
    )
    packed = pack_pieces(pieces, capacity=128, shard_pieces=300)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed).collect()
    }
    expected = encode_whole_texts(
        read_tokenizer_definition(PACKING_TOKENIZER), TEXTS, 1
    )
    rows = packed.collect()
    for row in rows:
        actual = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert actual == expected[row.doc_id][row.start : row.start + 128]
    assert sorted((row.doc_id, row.piece, row.start) for row in rows) == sorted(
        2
        * [
            (i, s // 128, s)
            for i, ids in enumerate(expected)
            for s in range(0, len(ids), 128)
        ]
    )
    assert sum(map(len, sequences.values())) == 2 * sum(map(len, expected))
    assert max(map(len, sequences.values())) == 128


def test_rows_with_invalid_length_get_null_offset(spark):
    pieces = spark.createDataFrame([(None,), (0,), (4,), (6,), (11,)], "length int")
    pieces = pieces.withColumn("offset", lit("mine"))
    packed = pack_pieces(pieces, capacity=10).orderBy("length")
    assert [row.offset for row in packed.collect()] == [None, None, 6, 0, None]
