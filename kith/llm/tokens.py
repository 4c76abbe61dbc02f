"""Batch tokenization using a ``tokenizers`` file.

A byte-level tokenizer always starts a new token at a space that precedes a visible character, and
at a punctuation mark that follows a letter. For these tokenizers, token ids are cached per word:
only cache misses are tokenized, and each text's ids are concatenated from those of its words. Other
tokenizers encode the full texts.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_MAX_CACHED_WORDS = 200_000
_MAX_CACHED_BYTES = 4 * 2**20
_WORDS_PER_CALL = 64

# With any of these options, a word's ids can vary or its token lengths do not sum to its byte length.
_SPECIAL_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)

# UTF-8 bytes that may begin a whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process and reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_at_spaces(json.loads(definition))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation).difference("_", *added_tokens)
        self._is_mark = np.isin(np.arange(256), list(map(ord, punctuation)))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets that delimit the texts."""
        if not self._by_words:
            return self._ask(texts)
        data, text_offsets = _to_buffers(texts.cast(pa.string()))
        word_offsets = _build_offsets(len(data), text_offsets, self._word_starts(data))
        cache_indices = self._places(_from_buffers(data, word_offsets))
        token_ids = self._word_ids.take(cache_indices)
        self._forget_newest()
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets where a token must start, ignoring punctuation used in added tokens."""
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        punct_offsets = np.flatnonzero(self._is_mark.take(data[1:])) + 1
        precedes_visible = ~_MAY_BEGIN_SPACE[data[space_offsets + 1]]
        return np.r_[
            space_offsets[precedes_visible],
            punct_offsets[_IS_LETTER[data[punct_offsets - 1]]],
        ]

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            np.array(encode([text.as_py()], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids_per_text]), np.cumsum(
            [0, *map(len, ids_per_text)]
        )

    def _places(self, words: pa.Array) -> pa.Array:
        """Tokenize and cache any new words, then return each word's index in the cache."""
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        data, word_offsets = _to_buffers(dict_encoded.dictionary[num_cached:])
        # Tokenize new words in concatenated batches. A word that started a text must also start a batch.
        can_concatenate = np.isin(word_offsets[:-1], self._word_starts(data)) & (
            np.diff(word_offsets) > 1
        )
        batch_offsets = _build_offsets(
            len(data),
            word_offsets[:-1][~can_concatenate],
            word_offsets[::_WORDS_PER_CALL],
        )
        token_ids, _ = self._ask(_from_buffers(data, batch_offsets))
        token_offsets = np.cumsum(self._token_bytes[token_ids]).searchsorted(
            word_offsets, side="right"
        )
        new_word_ids = pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), token_ids
        )
        self._words, self._word_ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._word_ids, new_word_ids]
        )
        return dict_encoded.indices[num_cached:]

    def _forget_newest(self) -> None:
        """Enforce the cache limits by evicting the newest entries, since frequent words are cached early."""
        num_within_limit = (
            _to_buffers(self._words)[1].searchsorted(_MAX_CACHED_BYTES, side="right")
            - 1
        )
        num_retained = min(int(num_within_limit), _MAX_CACHED_WORDS)
        self._words, self._word_ids = (
            self._words[:num_retained],
            self._word_ids[:num_retained],
        )
        pa.default_memory_pool().release_unused()


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            definition["model"].get(option) for option in _SPECIAL_MODEL_OPTIONS
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", ())
        )
    )


def _build_offsets(size: int, *positions: np.ndarray) -> np.ndarray:
    """Return the sorted union of ``positions``, 0 and ``size``."""
    is_boundary = np.zeros(size + 1, bool)
    for indices in chain(positions, [[0, size]]):
        is_boundary[indices] = True
    return np.flatnonzero(is_boundary)


def _to_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and the offsets that delimit the strings."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
