"""Pack documents into training sequences of bounded length, splitting only oversized documents.

Uses best-two-fit, based on Friesen and Langston, "Analysis of a compound bin packing algorithm"
(1991). Pieces are hash-partitioned into shards that are packed independently. All shards have a
similar length distribution, so the overhead is about one partially filled sequence per shard.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from shiftline.llm.runtime import (
    attach,
    to_binary_array,
    lengths_to_offsets,
    hint_shuffle_hash,
    concat_ranges,
    checkpoint_step,
    repartition_groups,
    text_chunks,
    temp_column_name,
)
from shiftline.llm.tokenizing import get_worker_encoder
from shiftline.sources.shipping import distribute_package

SEQUENCE_TOKENS = 4096
SHARD_PIECES = 100_000

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "row bigint, sequence_id bigint, offset bigint"
_TEXT_CHUNK_BYTES = 4 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids), where ``ids`` holds little-endian 32-bit token ids.
    A null or empty text produces one piece containing only ``end_id``. Each row is treated as a
    separate document, even if its id is null or duplicated.
    """
    distribute_package(docs.sparkSession)
    texts = docs.select(col(id_col).cast("bigint"), text_col).toDF("doc_id", "text")
    return texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer_path, end_id, capacity), _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    length_col: str = "length",
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each row to a sequence, adding or replacing ``sequence_id`` and ``offset``.

    Pieces in a sequence are contiguous from offset 0. All rows are preserved, including duplicates.
    Rows whose length is null or outside 1 to ``capacity`` get nulls in both columns. Packing tasks
    receive only the lengths, not the token data.
    """
    distribute_package(pieces.sparkSession)
    row_id_col = temp_column_name()
    # Checkpoint so that the generated row ids are stable across task retries.
    indexed_pieces = checkpoint_step(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    n_shards = max(1, -(-indexed_pieces.count() // shard_pieces))
    lengths = (
        indexed_pieces.select(row_id_col, col(length_col).cast("bigint"))
        .toDF("row", "length")
        .filter(col("length").between(1, capacity))
        .withColumn("shard", pmod(xxhash64("row"), lit(n_shards)))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        bins, offsets = best_two_fit(shard["length"].to_numpy(), capacity)
        sequence_ids = bins * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    placements = (
        repartition_groups(lengths, n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )
    return attach(indexed_pieces, [row_id_col], hint_shuffle_hash(placements)).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into a (sequence_id, ids, doc_ids, offsets) row."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin.

    Each bin is filled greedily with the longest pending item that fits. Its shortest item is then
    replaced by the best-fitting pair of pending items if that leaves less unused capacity.
    """
    pending = _PendingItems(lengths)
    packed_lengths = []
    bin_sizes = []
    while pending.lengths:
        current_bin, remaining_capacity = [], capacity
        while length := pending.longest_within(remaining_capacity):
            pending.take(length)
            current_bin.append(length)
            remaining_capacity -= length
        if (
            remaining_capacity
            and sum(pair := pending.best_pair(remaining_capacity + current_bin[-1]))
            > current_bin[-1]
        ):
            for length in pair:
                pending.take(length)
            pending.put_back(current_bin.pop())
            current_bin += pair
        packed_lengths += current_bin
        bin_sizes.append(len(current_bin))

    bins = np.repeat(np.arange(len(bin_sizes)), bin_sizes)
    global_offsets = lengths_to_offsets(np.array(packed_lengths, np.int64))
    offsets = (
        global_offsets[:-1]
        - global_offsets[lengths_to_offsets(np.array(bin_sizes, np.int64))[bins]]
    )
    # Items of equal length are interchangeable, so assign their slots in input order.
    slots = np.empty(len(lengths), np.int64)
    slots[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return bins[slots], offsets[slots]


class _PendingItems:
    """Items not yet assigned to a bin, stored as a count per length."""

    def __init__(self, lengths: np.ndarray):
        self._counts = np.bincount(lengths)
        self.lengths = np.flatnonzero(self._counts).tolist()

    def longest_within(self, max_length: int) -> int:
        n_fitting = bisect_right(self.lengths, max_length)
        return self.lengths[n_fitting - 1] if n_fitting else 0

    def best_pair(self, max_length: int) -> tuple[int, ...]:
        """Return the most balanced pair of lengths with the largest sum within ``max_length``."""
        lengths = np.flatnonzero(self._counts[:max_length] > 0)
        shorter = lengths[lengths <= max_length // 2][::-1]
        longer = lengths[np.searchsorted(lengths, max_length - shorter, "right") - 1]
        sums = (shorter + longer) * ((longer > shorter) | (self._counts[shorter] > 1))
        if not sums.any():
            return ()
        return int(longer[sums.argmax()]), int(shorter[sums.argmax()])

    def take(self, length: int) -> None:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1


def _tokenize_and_split(
    tokenizer_path: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = get_worker_encoder(tokenizer_path)
    for chunk in text_chunks(batches, chunk_bytes=_TEXT_CHUNK_BYTES):
        token_ids, offsets = encoder.encode(chunk["text"], end_id)
        n_pieces = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_offsets = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(token_ids, piece_offsets).cast(pa.binary()),
            }
        )
