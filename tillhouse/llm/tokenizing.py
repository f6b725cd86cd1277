"""Batch tokenization that encodes each distinct word only once."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import get_bytes_and_offsets

TOKEN_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 96 * 2**20
_ENTRY_BYTES = 160
_WORDS_PER_CALL = 2048

_BYTES = np.arange(256)
_IS_ASCII_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_ASCII_NON_LETTER = (_BYTES < 0x80) & ~_IS_ASCII_LETTER
# The excluded values are the UTF-8 lead bytes of all non-ASCII whitespace.
_STARTS_NON_WHITESPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def _supports_word_caching(config: dict) -> bool:
    """Check that the tokenizer only pre-tokenizes by the standard byte-level regex, with no dropout."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
    )


class WordCachingEncoder:
    """Encoder that matches `Tokenizer.encode` without added special tokens, several times faster.

    Byte-level BPE never merges across the space before a word or the end of a run of letters.
    Texts are split at these boundaries, and only words missing from a bounded cache are encoded.
    Texts are encoded whole for other tokenizer types, or when they contain a special token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_caching(json.loads(tokenizer_json))
        self._special = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache: dict[str, bytes] = {}
        self._cache_bytes = 0

    def _word_starts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data) > 1:
            is_boundary[:-2] = (data[:-1] == 0x20) & _STARTS_NON_WHITESPACE[data[1:]]
            is_boundary[1:-1] |= (
                _IS_ASCII_LETTER[data[:-1]] & _IS_ASCII_NON_LETTER[data[1:]]
            )
            for token in self._special:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: list[str]) -> None:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, TOKEN_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
            * TOKEN_DTYPE.itemsize
        )
        offsets = offsets.tolist()
        self._cache.update(
            zip(words, (ids[start:end] for start, end in zip(offsets, offsets[1:])))
        )
        self._cache_bytes += len(ids) + sum(map(len, words)) + _ENTRY_BYTES * len(words)

    def _look_up(self, words: list[str]) -> pa.Array:
        if self._cache_bytes > _CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        cache_misses = [word for word in words if word not in self._cache]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        return pa.array([self._cache[word] for word in words], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. A null text yields an empty array."""
        texts = texts.fill_null("")
        data, offsets = get_bytes_and_offsets(texts)
        starts = self._word_starts(texts, data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(distinct_words).take(words.indices)
        )
        text_ends = (
            id_offsets[np.searchsorted(starts, offsets[1:-1])] // TOKEN_DTYPE.itemsize
        )
        return np.split(ids.view(TOKEN_DTYPE), text_ends)
