"""Text quality statistics for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa

from shiftline.llm.words import Words, hash_pairs

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "shout": b"!?",
    "quote": b"'\"()-",
    "symbol": b"#$%&*+=@^_`~",
    "markup": b"/<>[\\]{|}",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_IN_CLASS = {
    name: np.isin(np.arange(256), list(chars)) for name, chars in _BYTE_CLASSES.items()
}
_CLASS_MATRIX = np.array(list(_IN_CLASS.values()), np.float64).T
_IS_LETTER = _IN_CLASS["lower"] | _IN_CLASS["upper"] | (np.arange(256) >= 0x80)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text, keyed by name. All are 0 for null and empty texts."""
    words = Words.of(texts)
    return {
        **_byte_statistics(words),
        **_word_statistics(words),
        **_repetition_statistics(words),
    }


def _byte_statistics(words: Words) -> dict[str, np.ndarray]:
    padded_lengths = np.diff(words.bounds)
    bins = (
        np.repeat(np.arange(len(padded_lengths)) * 256, padded_lengths)
        + words.data[: words.bounds[-1]]
    )
    histogram = np.bincount(bins, minlength=256 * len(padded_lengths)).reshape(-1, 256)
    histogram[:, ord(" ")] -= 1
    freqs = histogram / np.maximum(padded_lengths - 1, 1)[:, None]
    class_freqs = zip(_IN_CLASS, (freqs @ _CLASS_MATRIX).T)
    return {
        "n_bytes": padded_lengths - 1,
        "byte_entropy": -(freqs * np.log2(np.where(freqs > 0, freqs, 1))).sum(axis=1),
        **{f"{name}_share": freq for name, freq in class_freqs},
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    features = {
        "mean_word_length": lengths,
        "short_words": lengths <= 3,
        "long_words": lengths > 20,
        "capitalised_words": _IN_CLASS["upper"][first_bytes],
        "upper_case_words": _IN_CLASS["upper"][last_bytes],
        "letterless_words": ~(_IS_LETTER[first_bytes] | _IS_LETTER[last_bytes]),
        "plain_words": _IS_LETTER[first_bytes] & _IS_LETTER[last_bytes],
        "sentence_ends": _IN_CLASS["full_stop"][last_bytes],
    }
    means = {name: _mean_per_text(words, values) for name, values in features.items()}
    variance = _mean_per_text(words, lengths**2) - means["mean_word_length"] ** 2
    return {"n_words": words.counts, "word_length_variance": variance, **means}


def _mean_per_text(words: Words, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(words.counts))
    non_empty = np.flatnonzero(words.counts)
    sums[non_empty] = np.add.reduceat(values, words.first[non_empty], dtype=np.int64)
    return sums / np.maximum(words.counts, 1)


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    text_idx = words.owners()
    hashes = words.names()
    ngram_stats, ngrams = {}, hashes
    for n in (1, 2, 4):
        within_text = text_idx[: len(ngrams)] == text_idx[n - 1 :]
        duplicate_ratio, top_ratio = _duplicate_ratios(
            text_idx[n - 1 :][within_text], ngrams[within_text], n_texts
        )
        ngram_stats |= {
            f"repeated_{n}_grams": duplicate_ratio,
            f"commonest_{n}_gram": top_ratio,
        }
        ngrams = hash_pairs(ngrams[:-n], ngrams[n:])

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    after_newlines = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    line_starts = np.union1d(after_newlines, words.first)[:-1]
    n_lines = np.bincount(text_idx[line_starts], minlength=n_texts)
    return {
        **ngram_stats,
        "stutters": _mean_per_text(words, repeats_previous),
        "words_per_line": words.counts / np.maximum(n_lines, 1),
        "repeated_lines": _duplicate_ratios(
            text_idx[line_starts], np.add.reduceat(hashes, line_starts), n_texts
        )[0],
    }


def _duplicate_ratios(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items, overall and for its most frequent item.

    The first occurrence of an item does not count as a duplicate.
    """
    keys = np.sort(text_idx.view(np.uint64) << 44 | hashes >> 20)
    dup_keys, dup_counts = np.unique(
        keys[1:][keys[1:] == keys[:-1]], return_counts=True
    )
    dup_text_idx = (dup_keys >> 44).view(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, dup_text_idx, dup_counts)
    n_items = np.maximum(np.diff(np.searchsorted(text_idx, np.arange(n_texts + 1))), 1)
    return (
        np.bincount(dup_text_idx, dup_counts, n_texts) / n_items,
        max_counts / n_items,
    )
