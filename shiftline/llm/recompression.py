"""Recompression of word sequences, based on Jeż, "Recompression" (JACM, 2016).

The algorithm alternates between two steps. Run compression replaces each maximal run of a symbol
with a new symbol. Pair compression partitions the symbols into left and right sets and merges
each adjacent left-right pair. Symbol names and sides come from content hashes, so they are
consistent across tasks without a shared dictionary, and identical passages produce identical
symbols except at their boundaries.

Each symbol tracks its *support*: the range of words examined to produce it. The symbol occurs
wherever those words occur. If a window contains a symbol's support, every duplicate of that
window is therefore guaranteed to contain the symbol.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from shiftline.llm.words import hash_pairs

_LENGTH_BITS = 6
_WINDOW_BATCH_SIZE = 1 << 18


class Symbols(NamedTuple):
    """A symbol sequence as parallel arrays of hashes (``name``), word ranges and support ranges."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    support_start: np.ndarray
    support_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at ``indices``."""
        return Symbols(*(column.take(indices) for column in self))

    def with_neighbours(self, max_support: int) -> tuple[np.ndarray, np.ndarray]:
        """Return support bounds extended to cover the supports of adjacent symbols.

        Both ends of the sequence are padded by ``max_support`` in place of a neighbour.
        """
        start, end = self.support_start, self.support_end
        return np.append(start[:1] - max_support, start[:-1]), np.append(
            end[1:], end[-1:] + max_support
        )


def compress_runs(
    symbols: Symbols, words: np.ndarray, max_support: int
) -> tuple[Symbols, np.ndarray]:
    """Merge maximal runs and return the new sequence and the indices of its new symbols.

    One adjacent word is usually enough to prove that a run is maximal. Otherwise the support is
    extended to cover that of the adjacent symbol.
    """
    hashes, start, end, support_start, support_end = symbols
    left_bound, right_bound = symbols.with_neighbours(max_support)
    may_extend_left = words.take(start - 1, mode="clip") == words.take(end - 1)
    may_extend_right = words.take(end, mode="clip") == words.take(start)
    left_bound = np.where(
        may_extend_left, left_bound, np.minimum(support_start, start - 1)
    )
    right_bound = np.where(
        may_extend_right, right_bound, np.maximum(support_end, end + 1)
    )
    widened = Symbols(hashes, start, end, left_bound, right_bound)
    is_boundary = hashes[1:] != hashes[:-1]
    if is_boundary.all():
        return widened, np.empty(0, np.int64)
    first_idx = np.flatnonzero(np.append(True, is_boundary))
    run_lengths = np.diff(first_idx, append=len(hashes))
    merged = widened.take(first_idx)
    run_idx = np.flatnonzero(run_lengths > 1)
    last_idx = first_idx[run_idx] + run_lengths[run_idx] - 1
    merged.name[run_idx] = hash_pairs(
        merged.name[run_idx], run_lengths[run_idx].view(np.uint64)
    )
    merged.end[run_idx], merged.support_end[run_idx] = (
        end[last_idx],
        right_bound[last_idx],
    )
    return merged, run_idx


def compress_pairs(
    symbols: Symbols, side_bit: int, max_support: int
) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs and return the new sequence and the indices of its new symbols.

    Whether a left symbol merges depends on its successor, and a right symbol on its predecessor.
    """
    hashes, start, end, support_start, support_end = symbols
    left_bound, right_bound = symbols.with_neighbours(max_support)
    is_right = (hashes & np.uint64(1 << side_bit)) != 0
    left_bound = support_start + is_right * (left_bound - support_start)
    right_bound = right_bound + is_right * (support_end - right_bound)
    is_pair = is_right[1:] > is_right[:-1]
    merged = Symbols(hashes, start, end, left_bound, right_bound).take(
        np.flatnonzero(np.append(True, ~is_pair))
    )
    left_idx = np.flatnonzero(is_pair)
    pair_idx = left_idx - np.arange(len(left_idx))
    merged.name[pair_idx] = hash_pairs(hashes[left_idx], hashes[left_idx + 1])
    merged.end[pair_idx] = end[left_idx + 1]
    return merged, pair_idx


def iter_stable_symbols(words: np.ndarray, max_support: int) -> Iterator[Symbols]:
    """Yield each step's new symbols whose support spans at most ``max_support`` words."""
    starts = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, starts, starts + 1, starts, starts + 1)
    for step in count():
        if step % 2 == 0:
            symbols, new_idx = compress_runs(symbols, words, max_support)
        else:
            symbols, new_idx = compress_pairs(symbols, step // 2 % 64, max_support)
        is_stable = symbols.support_end - symbols.support_start <= max_support
        if not is_stable.any():
            return
        yield symbols.take(new_idx[is_stable[new_idx]])


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Return each sliding window's anchor: the longest symbol it is guaranteed to contain.

    Supports are limited to half a window so that many consecutive windows can share a symbol.
    Identical windows get the same anchor. A window with no guaranteed run or pair falls back to
    its first word.
    """
    starts = range(0, len(words) - window + 1, _WINDOW_BATCH_SIZE)
    batches = (
        words[start : start + _WINDOW_BATCH_SIZE + window - 1] for start in starts
    )
    return np.concatenate([_best_symbols(batch, window).copy() for batch in batches])


def _best_symbols(words: np.ndarray, window: int) -> np.ndarray:
    # Sparse table: a rank at level j covers 2**j consecutive windows, so two cover any range.
    ranks = np.zeros((window.bit_length(), len(words) + window + 1), np.uint64)
    ranks[0, window:-1] = words >> _LENGTH_BITS
    flat_ranks = ranks.reshape(-1)
    floor_log2 = np.frexp(np.arange(window + 1))[1].astype(np.int64) - 1
    for hashes, start, end, support_start, support_end in iter_stable_symbols(
        words, (window + 1) // 2
    ):
        length = np.minimum(end - start, (1 << _LENGTH_BITS) - 1).astype(np.uint64)
        rank = length << 64 - _LENGTH_BITS | hashes >> _LENGTH_BITS
        range_end = support_start + window + 1
        level = floor_log2[range_end - support_end]
        np.maximum.at(flat_ranks, level * ranks.shape[1] + support_end, rank)
        np.maximum.at(
            flat_ranks, level * ranks.shape[1] + range_end - (1 << level), rank
        )
    for level in range(len(ranks) - 1, 0, -1):
        child_ranks = ranks[level - 1]
        half = 1 << level - 1
        np.maximum(child_ranks, ranks[level], out=child_ranks)
        np.maximum(child_ranks[half:], ranks[level, :-half], out=child_ranks[half:])
    return ranks[0, window : len(words) + 1]


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Hash the full contents of each sliding window using prefix doubling."""
    hashes, prefix_len = words, 1
    while prefix_len < window:
        shift = min(prefix_len, window - prefix_len)
        hashes = hash_pairs(hashes[:-shift], hashes[shift:])
        prefix_len = prefix_len + shift
    return hashes
