"""Encode texts as token ids with a ``tokenizers`` file, encoding each distinct word only once."""

import json
import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shiftline.llm.runtime import to_binary_array, to_byte_buffer, lengths_to_offsets
from shiftline.llm.words import is_word_byte

ID_TYPE = np.dtype("<u4")

# A full cache takes about 60 MB in each Python worker.
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 48

# Pre-tokenizer regex of word-level BPE files: contractions, letters, single digits, other symbols.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file ``name`` in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Caching encoder that matches the tokenizer's full-text output, without special tokens.

    If the tokenizer is known never to merge across word boundaries, texts are split into words
    and each word's token ids are cached. Otherwise each text is encoded whole.
    """

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_wordwise_encoding(json.loads(config_json))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``eos_id`` after each text, and per-text offsets."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = (
            _word_boundaries(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        id_bytes, word_offsets = to_byte_buffer(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        ids = np.insert(id_bytes.view(ID_TYPE), offsets[1:], eos_id)
        return ids, offsets + np.arange(len(offsets))

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(results) if ids is None], 256
        ):
            texts = [words[i].decode(errors="replace") for i in miss_indices]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
            packed = to_binary_array(ids, lengths_to_offsets(list(map(len, id_lists))))
            for i, word_ids in zip(miss_indices, packed.to_numpy(zero_copy_only=False)):
                results[i] = word_ids
                if (
                    len(words[i]) <= _MAX_CACHED_WORD_LENGTH
                    and len(self._known) < _MAX_CACHED_WORDS
                ):
                    self._known[words[i]] = word_ids
        return results

    def make_room(self) -> None:
        """Evict the newest entries until the cache is at most 90% full.

        Common words are cached early, and freeing space lets the cache adapt to vocabulary drift.
        """
        while len(self._known) > 0.9 * _MAX_CACHED_WORDS:
            self._known.popitem()


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> TextEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(path, encoding="utf-8") as file:
        return TextEncoder(file.read())


def get_worker_encoder(path: str) -> TextEncoder:
    """Return this worker's cached encoder. The file at ``path`` must exist on every executor."""
    encoder = _load_encoder(path)
    encoder.make_room()
    return encoder


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where whitespace follows non-whitespace, or a comma or period follows an ASCII letter."""
    in_word = is_word_byte(data)
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    is_known_non_space = data > 0x20
    is_known_non_space[1:] &= data[:-1] != 0xC2
    is_known_non_space[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_known_non_space[:-1] & ~in_word[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    return is_boundary


def _supports_wordwise_encoding(config: dict) -> bool:
    normalizer = config.get("normalizer")
    pretokenizer = config.get("pre_tokenizer")
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pretokenizers = (
        pretokenizer.get("pretokenizers", [pretokenizer]) if pretokenizer else []
    )
    split_config = {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
    }
    is_word_split = [
        split_config.items() <= step.items() and step["invert"]
        for step in pretokenizers
    ]
    is_byte_level = [
        s["type"] == "ByteLevel" and not s["add_prefix_space"] for s in pretokenizers
    ]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and all(map(any, zip(is_word_split, is_byte_level)))
        and (
            any(is_word_split)
            or any(step.get("use_regex", True) for step in pretokenizers)
        )
        and all(map(_is_never_split, config.get("added_tokens", [])))
    )


def _is_never_split(token: dict) -> bool:
    is_context_sensitive = any(
        token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    content = np.frombuffer(token["content"].encode(), np.uint8)
    return not is_context_sensitive and not _word_boundaries(content).any()
