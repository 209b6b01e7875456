"""Simple-8b encoding, based on Anh and Moffat, "Index compression using 64-bit words" (2010).

The top four bits of a word select how its other 60 bits are divided among equal-width values.
Selector 1 is an escape: it holds the top four bits of a value too wide for the following word.
Every word is self-describing, so any run of whole blocks can be decoded without looping over words.
"""

import numpy as np

from shiftline.llm.runtime import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
ESCAPE, SINGLE = 1, 15

_PAYLOAD_BITS = 60
_PAYLOAD_MASK = np.uint64((1 << _PAYLOAD_BITS) - 1)


def encode(
    values: np.ndarray, block_values: int = BLOCK_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned ``values``, returning the packed words and each block's word offset."""
    values = values.astype(np.uint64)
    best_selectors = _densest_selectors(values, block_values)
    starts = _word_starts(best_selectors, block_values)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        fields = (
            values[starts[word_idx] + slots] << slots.view(np.uint64) * WIDTHS[selector]
        )
        words[word_idx] |= np.bitwise_or.reduce(fields) & _PAYLOAD_MASK

    overflow_idx = np.flatnonzero(values[starts] > _PAYLOAD_MASK)
    escapes = (
        np.uint64(ESCAPE << _PAYLOAD_BITS)
        | values[starts[overflow_idx]] >> _PAYLOAD_BITS
    )
    block_offsets = np.searchsorted(starts, np.arange(0, len(values), block_values))
    return np.insert(words, overflow_idx, escapes), block_offsets + np.searchsorted(
        overflow_idx, block_offsets
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the ``words`` of one or more blocks into unsigned 64-bit values."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    payloads = words & _PAYLOAD_MASK
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        slots = np.arange(COUNTS[selector])[:, None]
        fields = payloads[word_idx] >> slots.view(np.uint64) * width
        values[offsets[word_idx] + slots] = fields & (
            np.uint64(1) << width
        ) - np.uint64(1)
    escape_idx = np.flatnonzero(selectors == ESCAPE)
    values[offsets[escape_idx]] |= payloads[escape_idx] << _PAYLOAD_BITS
    return values


def _densest_selectors(values: np.ndarray, block_values: int) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within its block."""
    n_blocks = -(-len(values) // block_values)
    # The padding exceeds every selector width, so no word can cross a block boundary.
    bit_widths = np.full(n_blocks * block_values, 255, np.uint8)
    bit_widths[: len(values)] = np.frexp(values.astype(np.float64))[1]
    bit_widths = np.pad(
        bit_widths.reshape(-1, block_values),
        ((0, 0), (0, COUNTS.max())),
        constant_values=255,
    )
    max_widths = bit_widths[:, :block_values].copy()
    n_scanned = 1
    selectors = np.full(max_widths.shape, SINGLE, np.uint8)
    for selector in (*range(SINGLE - 1, ESCAPE, -1), 0):
        for offset in range(n_scanned, COUNTS[selector]):
            np.maximum(
                max_widths,
                bit_widths[:, offset : offset + block_values],
                out=max_widths,
            )
        fits = max_widths <= int(WIDTHS[selector])
        n_scanned = COUNTS[selector]
        if not fits.any():
            break
        np.copyto(selectors, selector, where=fits)
    return selectors.reshape(-1)[: len(values)]


def _word_starts(best_selectors: np.ndarray, block_values: int) -> np.ndarray:
    """Return the index of each word's first value. The scan is vectorized across blocks."""
    n_values = len(best_selectors)
    next_start = np.append(np.arange(n_values) + COUNTS[best_selectors], n_values)
    is_start = np.zeros(n_values + 1, bool)
    is_start[n_values] = True
    cursors = np.arange(0, n_values, block_values)
    while len(cursors):
        is_start[cursors] = True
        cursors = next_start[cursors]
        cursors = cursors[~is_start[cursors]]
    return np.flatnonzero(is_start[:-1])
