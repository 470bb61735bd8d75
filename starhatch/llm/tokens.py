"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starhatch.llm.arrays import lengths_to_offsets
from starhatch.llm.blocks import to_binary_array, strings, flatten_utf8

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_BLOCK_BYTES = 512 << 10
MAX_CACHE_BYTES = 80 << 20

_CACHE_ENTRY_BYTES = 120
_WORDS_PER_CALL = 32


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the Spark tasks, and the end-of-document token id."""

    definition: str
    size: int
    encodes_by_word: bool
    end_id: int

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> "Vocabulary":
        """Load a tokenizer file, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            definition, size, _can_encode_by_word(json.loads(definition)), end_id
        )

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def _can_encode_by_word(definition: dict) -> bool:
    """Return whether splitting text at the boundaries from ``_build_word_boundary_table`` preserves its token ids."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            definition["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(token["content"].isascii() for token in added_tokens)
    )


def _build_word_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that the byte-level pre-tokenizer splits regardless of context.

    It splits before whitespace that follows a visible character, and before punctuation that follows a letter or digit.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[ord("!") :, list(b" \n")] = True
    is_boundary[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    for token in added_tokens:
        for pair in pairwise(token.encode()):
            is_boundary[pair] = False
    return is_boundary


class CachingEncoder:
    """An encoder that produces the same ids as the tokenizer, with a per-task cache to avoid re-encoding words."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0
        # Byte-level tokens have one character per input byte.
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(vocabulary.size, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._cuts = _build_word_boundary_table(
            [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
        )
        # The last two UTF-8 bytes of each non-ASCII whitespace character. Unicode has none above U+3000.
        self._ends_blank = np.zeros((256, 256), bool)
        for whitespace in filter(str.isspace, map(chr, range(0x80, 0x3001))):
            self._ends_blank[tuple(whitespace.encode()[-2:])] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and their offsets, with ``end_id`` after each text. Nulls are treated as empty."""
        ids, offsets = (
            self._by_word(texts)
            if self._vocabulary.encodes_by_word
            else self._whole(texts)
        )
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in strings(texts)
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(ids), self._vocabulary.dtype
        ), lengths_to_offsets(list(map(len, ids)))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_utf8(pa.array(strings(texts), pa.large_string()))
        is_boundary = self._word_bounds(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        packed_ids, word_offsets = flatten_utf8(
            self._cached(words.dictionary).take(words.indices)
        )
        dtype = self._vocabulary.dtype
        return (
            packed_ids.view(dtype),
            word_offsets[np.searchsorted(boundaries, offsets)] // dtype.itemsize,
        )

    def _word_bounds(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, from 0 through ``len(data)``, where it is safe to split."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.ravel()[byte_pairs]
        ambiguous_indices = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80))
        is_boundary[ambiguous_indices + 2] = ~self._ends_blank.ravel()[
            byte_pairs[ambiguous_indices]
        ]
        return is_boundary

    def _cached(self, words: pa.Array) -> pa.Array:
        if self._cache_bytes > MAX_CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        cache_keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._cache.get, cache_keys)), pa.binary())
        if not cached_ids.null_count:
            return cached_ids
        is_miss = cached_ids.is_null()
        uncached_words = words.filter(is_miss)
        encoded = self._encode_words(uncached_words)
        self._cache_bytes += (
            uncached_words.nbytes
            + encoded.nbytes
            + len(uncached_words) * _CACHE_ENTRY_BYTES
        )
        self._cache.update(
            zip(
                cache_keys[is_miss.to_numpy(zero_copy_only=False)],
                encoded.to_numpy(zero_copy_only=False),
            )
        )
        return pc.replace_with_mask(cached_ids, is_miss, encoded)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Batch-encode words by concatenating them at safe boundaries, then split the ids per word by byte length."""
        data, offsets = flatten_utf8(words)
        is_batch_boundary = ~self._word_bounds(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = is_batch_boundary[-1] = True
        ids, _ = self._whole(to_binary_array(data, offsets[is_batch_boundary]))
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
