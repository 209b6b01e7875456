"""Substring deduplication: remove long passages that already occur in an earlier document.

Recompression assigns each window of words an *anchor*: a high-level symbol shared by all copies of
that window. Adjacent windows usually have the same anchor and are merged into one *span*, so only
about one row per seventeen words is shuffled. Three aggregations then narrow the search:

1. anchors that occur in only one document are dropped, which eliminates most of the corpus;
2. spans that occur in full in an earlier document are marked as duplicates outright;
3. the distinct spans of an anchor, which arise where a duplicate starts, ends or was edited, are
   compared window by window.

Each aggregation only tracks the minimum or maximum id, so even a passage found in a third of all
documents causes no pair explosion or skewed task. Windows are considered equal if both their
64-bit anchors and their 64-bit hashes (the ``name`` column) match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct

from shiftline.llm.recompression import window_anchors, window_hashes
from shiftline.llm.runtime import (
    attach,
    map_texts,
    hint_shuffle_hash,
    concat_ranges,
    checkpoint_step,
    text_chunks,
    temp_column_name,
)
from shiftline.llm.words import Words
from shiftline.sources.shipping import distribute_package

WINDOW_WORDS = 50

_OCCURRENCE_SCHEMA = (
    "anchor bigint, name bigint, doc_id bigint, start int, n_windows int"
)
_REMOVAL_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Duplicates are detected on the original input, and the remaining text keeps its whitespace.
    Adds ``n_words`` (counted before removal), ``n_removed``, and ``removed`` (the disjoint ranges
    of removed word indices), replacing any existing columns with those names.

    No rows are dropped. Null texts stay null and have no words. Repeats within a document, or
    across rows with the same id, are preserved. Rows with a null id are excluded from matching.
    Each id is assumed to identify one text: rows that share an id have the same ranges removed.
    """
    ranges_col = temp_column_name()
    result_col = temp_column_name()
    ranges = find_repeated_ranges(docs, window, id_col, text_col)
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias(ranges_col)
    )
    removal_expr = map_texts(
        docs.sparkSession, _remove_ranges, _REMOVAL_RESULT_SCHEMA, text_col, ranges_col
    )
    added_cols = {
        name: col(result_col)[name] for name in ("n_words", "n_removed", "removed")
    }
    return (
        attach(docs, [id_col], hint_shuffle_hash(ranges_by_doc))
        .withColumn(result_col, removal_expr)
        .withColumns({text_col: col(result_col)["text"], **added_cols})
        .drop(ranges_col, result_col)
    )


def find_repeated_ranges(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, start, end) word ranges that duplicate earlier text. Ranges may overlap."""
    distribute_package(docs.sparkSession)
    texts = (
        docs.select(col(id_col).cast("bigint"), text_col)
        .toDF("doc_id", "text")
        .dropna()
    )
    spans = checkpoint_step(
        texts.mapInArrow(partial(_iter_anchor_spans, window), _OCCURRENCE_SCHEMA)
    )
    candidate_spans = _with_first_doc_id(_filter_shared_anchors(spans))

    unresolved_spans = _filter_shared_anchors(
        candidate_spans.filter("doc_id = first_id")
    )
    spans_by_doc = unresolved_spans.groupBy("doc_id").agg(
        collect_set(struct("anchor", "start", "n_windows")).alias("stretches")
    )
    candidate_docs = texts.join(hint_shuffle_hash(spans_by_doc), "doc_id")
    windows = candidate_docs.mapInArrow(
        partial(_iter_window_hashes, window), _OCCURRENCE_SCHEMA
    )
    candidate_windows = _with_first_doc_id(checkpoint_step(windows))
    return (
        candidate_spans.unionByName(candidate_windows)
        .filter("doc_id > first_id")
        .selectExpr("doc_id", "start", f"start + n_windows + {window - 1} AS end")
        .distinct()
    )


def _filter_shared_anchors(occurrences: DataFrame) -> DataFrame:
    """Keep the ``occurrences`` whose anchor appears in more than one document."""
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    shared_anchors = (
        occurrences.groupBy("anchor").agg(is_shared).filter("shared").select("anchor")
    )
    # Spark only splits skewed join keys if neither side is already partitioned by the join key.
    return checkpoint_step(
        occurrences.join(checkpoint_step(shared_anchors), "anchor", "left_semi")
    )


def _with_first_doc_id(occurrences: DataFrame) -> DataFrame:
    """Add ``first_id``, the minimum id among documents that contain the same word sequence."""
    first_ids = checkpoint_step(
        occurrences.groupBy("anchor", "name").agg(F.min("doc_id").alias("first_id"))
    )
    return checkpoint_step(occurrences.join(first_ids, ["anchor", "name"]))


def _iter_anchor_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = Words.of(chunk["text"])
        positions = concat_ranges(
            words.first[:-1], np.maximum(words.counts - window + 1, 0)
        )
        if not len(positions):
            continue
        word_hashes = words.names()
        anchors = window_anchors(word_hashes, window)[positions]
        text_idx = words.owners()[positions]
        is_boundary = (anchors[1:] != anchors[:-1]) | (text_idx[1:] != text_idx[:-1])
        span_starts = np.flatnonzero(np.append(True, is_boundary))
        yield _build_occurrence_batch(
            anchors[span_starts],
            np.add.reduceat(window_hashes(word_hashes, window)[positions], span_starts),
            chunk["doc_id"].take(text_idx[span_starts]),
            positions[span_starts] - words.first[text_idx[span_starts]],
            np.diff(span_starts, append=len(positions)),
        )


def _iter_window_hashes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words, spans = Words.of(chunk["text"]), chunk["stretches"]
        anchors, starts, n_windows = (
            field.to_numpy() for field in spans.flatten().flatten()
        )
        text_idx = np.repeat(np.arange(len(chunk)), spans.value_lengths().to_numpy())
        n_windows = np.clip(words.counts[text_idx] - window + 1 - starts, 0, n_windows)
        text_idx = np.repeat(text_idx, n_windows)
        starts = concat_ranges(starts, n_windows)
        hashes = window_hashes(words.names(), window)[words.first[text_idx] + starts]
        doc_ids = chunk["doc_id"].take(text_idx)
        yield _build_occurrence_batch(
            np.repeat(anchors, n_windows), hashes, doc_ids, starts, np.ones_like(starts)
        )


def _build_occurrence_batch(
    anchors: np.ndarray,
    hashes: np.ndarray,
    doc_ids: pa.Array,
    starts: np.ndarray,
    n_windows: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "anchor": anchors.view(np.int64),
            "name": hashes.view(np.int64),
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
        }
    )


def _remove_ranges(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    text_idx = np.repeat(
        np.arange(len(texts)), cuts.value_lengths().fill_null(0).to_numpy()
    )
    # Pad each text by one position so that ranges from adjacent texts are never merged.
    offsets = words.first + np.arange(len(words.first))
    starts, ends = (
        np.sort(
            offsets[text_idx] + np.minimum(field.to_numpy(), words.counts[text_idx])
        )
        for field in cuts.flatten().flatten()
    )
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, overlaps + 1)
    ends = np.delete(ends, overlaps)
    starts, ends = starts[starts < ends], ends[starts < ends]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    starts = starts - offsets[text_idx]
    ends = ends - offsets[text_idx]

    removed = [[] for _ in range(len(texts))]
    for row, start, end in zip(text_idx.tolist(), starts.tolist(), ends.tolist()):
        removed[row].append((start, end))
    cleaned = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    for row in np.unique(text_idx):
        cleaned[row] = _remove_words(words, row, removed[row])
    n_removed = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned, pa.string()),
            words.counts,
            n_removed,
            pa.array(removed, _RANGES_TYPE),
        ],
        ["text", "n_words", "n_removed", "removed"],
    )


def _remove_words(words: Words, row: int, ranges: list[tuple[int, int]]) -> bytes:
    """Return one text's bytes without the words in ``ranges`` or their trailing whitespace."""
    word_slice = slice(words.first[row], words.first[row + 1])
    offsets = np.append(words.starts[word_slice], words.bounds[row + 1])
    bounds = [words.bounds[row] + 1, *offsets[np.ravel(ranges)], offsets[-1]]
    return b"".join(
        words.data[start:end].tobytes() for start, end in zip(bounds[::2], bounds[1::2])
    )
