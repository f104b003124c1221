"""Encode texts with a ``tokenizers`` file, caching token ids per word."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from ridelake.llm.arrays import to_binary_array, sizes_to_offsets, unpack_binary_array
from ridelake.llm.text import batch_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

# Possible first bytes of a whitespace character in UTF-8.
_WHITE_SPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
_REMEMBERED_BYTES = 64 * 2**20
_ENTRY_BYTES = 128
_WORDS_PER_CALL = 128
_SLICE_BYTES = 4 * 2**20


def read_tokenizer(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder`` (default ``$TOKENIZER_DIR``) to ship to tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts to token ids as little-endian bytes, without adding special tokens.

    A byte-level tokenizer always starts a new token at a space before a visible character, and at
    punctuation after a letter. Texts are split at these boundaries and each word's ids are stored
    in a size-limited cache, which is several times faster. Other tokenizers encode texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, but by default the library starts one thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._by_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
            )
        )
        self._begins_word = np.ones(256, bool)
        self._begins_word[_WHITE_SPACE_LEAD_BYTES] = False
        punctuation = set(string.punctuation).difference(
            *(token.content for token in added_tokens.values())
        )
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        # A byte-level token has one character for each byte of text.
        token_sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, token in added_tokens.items():
            token_sizes[token_id] = len(token.content.encode())
            self._begins_word[token.content.encode()[0]] = False
        self._token_bytes = np.array(
            [token_sizes.get(token_id, 0) for token_id in range(max(token_sizes) + 1)]
        )
        self._known: dict[bytes, bytes] = {}
        self._room = _REMEMBERED_BYTES

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text; a null text yields empty bytes."""
        for batch in batch_texts(texts, _SLICE_BYTES):
            yield from self._encode_slice(batch)

    def _encode_slice(self, texts: pa.Array) -> list[bytes]:
        if not self._by_words:
            return [self._plain_ids(text).tobytes() for text in texts.to_pylist()]
        data, offsets = unpack_binary_array(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = unpack_binary_array(
            self._remembered_ids(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        ).to_pylist()

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        before_punctuation = np.flatnonzero(
            np.frombuffer(bytes(data[1:]).translate(self._is_mark), bool)
        )
        is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
        return is_boundary

    def _remembered_ids(self, unique_words: pa.Array) -> pa.Array:
        words = unique_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        new_words = unique_words.filter(is_cache_miss)
        new_ids = self._word_ids(new_words)
        self._room -= _ENTRY_BYTES * len(new_words) + new_words.nbytes + new_ids.nbytes
        if self._room > 0:
            self._known.update(
                zip(words[is_cache_miss], new_ids.to_numpy(zero_copy_only=False))
            )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them at safe boundaries to reduce tokenizer call overhead."""
        data, offsets = unpack_binary_array(words)
        can_concat = self._safe_cuts(data)[offsets] & (np.diff(offsets, append=0) > 1)
        can_concat[::_WORDS_PER_CALL] = False
        chunks = (
            to_binary_array(data, offsets[~can_concat]).view(pa.string()).to_pylist()
        )
        ids = np.concatenate([np.empty(0, "<u4"), *map(self._plain_ids, chunks)])
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _plain_ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4")
