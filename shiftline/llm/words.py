"""Split, count and hash words delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from shiftline.llm.runtime import to_byte_buffer

_SPACE_BYTE = 0x20
_VECTORISED_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The multipliers of the SplitMix64 finaliser, and the golden ratio as a 64-bit fraction.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim ``text`` and collapse whitespace to single spaces. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " "))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a 64-bit hash that is deterministic across tasks."""
    return mix64(left * _GOLDEN_RATIO_64 + right)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != _SPACE_BYTE) & (data - np.uint8(0x09) > 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as offsets into a single UTF-8 buffer.

    Text ``i`` spans bytes ``bounds[i]`` to ``bounds[i + 1]``, starting with an inserted space,
    and words ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words, treating nulls as empty."""
        data, offsets = to_byte_buffer(texts)
        # Pad with eight trailing spaces so an 8-byte read from within any word stays in bounds.
        data = np.insert(data, np.append(offsets, [offsets[-1]] * 7), _SPACE_BYTE)
        bounds = offsets + np.arange(len(offsets))
        in_word = is_word_byte(data)
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = hash_pairs(lengths.view(np.uint64), prefixes)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = hash_pairs(hashes[pending], chunk)
            pending = pending[remaining > 8]
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes
