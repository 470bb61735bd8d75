"""Word shingle sets, similarity sketches and exact Jaccard matching for a block of texts.

Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the shingle width
produces a single shingle of all its words, and a text with no words produces none.
"""

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starhatch.llm.arrays import (
    ODD_MULTIPLIER,
    distinct,
    mix64,
    lengths_to_offsets,
    owners,
    random_keys,
    concat_ranges,
    span_hashes,
)
from starhatch.llm.blocks import to_binary_array, flatten_utf8

_ITEM_BITS = np.uint64(52)
_HALF_BITS = np.uint64(32)
_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """One sorted set of shingle ids per text, stored as a flat array with offsets."""

    items: np.ndarray
    offsets: np.ndarray


def word_digests(texts: pa.Array) -> list[bytes]:
    """Return the SHA-256 of each text's words, truncated to 128 bits. Equal digests imply equal shingle sets."""
    word_lists = (
        (raw or b"").lower().split()
        for raw in texts.cast(pa.large_binary()).to_pylist()
    )
    return [hashlib.sha256(b" ".join(words)).digest()[:16] for words in word_lists]


def hashed_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the shingles of at most 4096 texts as 52-bit hashes that are consistent across tasks."""
    data, starts, ends, offsets = _tokenize_words(texts)
    hashes, offsets = _build_shingles(
        span_hashes(data, starts, ends),
        offsets,
        width,
        lambda acc, word_hash: acc * ODD_MULTIPLIER + word_hash,
    )
    return _to_shingle_sets(
        mix64(hashes) >> (np.uint64(64) - _ITEM_BITS), offsets, _ITEM_BITS
    )


def exact_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the shingles as collision-free ids that are comparable only within this block of texts."""
    data, starts, ends, offsets = _tokenize_words(texts)
    words_and_separators = to_binary_array(
        data, np.append(np.stack([starts, ends], axis=1), len(data))
    )
    word_ids = (
        words_and_separators.dictionary_encode()
        .indices.to_numpy()[::2]
        .astype(np.uint64)
        + 1
    )

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left << _HALF_BITS | right, return_inverse=True)[1].astype(
            np.uint64
        )

    return _to_shingle_sets(
        *_build_shingles(word_ids, offsets, width, encode_pairs), _HALF_BITS
    )


def similarity_sketches(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` bins per set. The probability that two sets match in a bin is their Jaccard similarity.

    In each round every item is hashed into one bin, and a bin keeps the minimum value from the earliest round that
    hit it. After ``size`` rounds, round ``size + b`` puts all items into bin ``b``, so every bin is filled. A set stops
    as soon as its bins are full, which takes a single round for large sets. Since items are sampled without
    replacement within a round, the estimate is at least as concentrated as with independent hash functions
    (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017).
    """
    sketches = np.full((len(sets.offsets) - 1, size), _EMPTY_BIN)
    items = sets.items
    rows = owners(sets.offsets)
    round_keys = random_keys(2 * size, seed=1)
    completed_rounds = 0
    while len(items):
        # Later rounds never overwrite earlier ones, so rounds can be batched.
        rounds = np.arange(
            completed_rounds, min(max(1, 2 * completed_rounds), 2 * size)
        )[:, None]
        hashes = mix64(items ^ round_keys[rounds])
        bins = np.where(
            rounds < size,
            hashes.astype(np.uint32).astype(np.int64) * size >> 32,
            rounds - size,
        )
        values = rounds.astype(np.uint64) << _ITEM_BITS | hashes >> (
            np.uint64(64) - _ITEM_BITS
        )
        np.minimum.at(sketches.ravel(), (rows * size + bins).ravel(), values.ravel())
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[rows]
        items = items[has_empty_bins]
        rows = rows[has_empty_bins]
        completed_rounds = completed_rounds + len(rounds)
    return sketches


def find_spanning_edges(
    sets: ShingleSets, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over row pairs with ``100 * intersection >= threshold_pct * union``.

    Each visited set is compared only with unvisited sets, so a cluster of near-duplicates costs about one pass
    over its sets.
    """
    items = sets.items.astype(np.intp)
    sizes = np.diff(sets.offsets)
    doc_freqs = np.bincount(items)
    is_shared = doc_freqs[items] > 1
    shared_counts = np.diff(lengths_to_offsets(is_shared)[sets.offsets])
    items = items[is_shared]
    starts = lengths_to_offsets(shared_counts)
    unvisited = np.flatnonzero(
        (100 * shared_counts >= threshold_pct * sizes) & (shared_counts > 0)
    )
    item_mask = np.zeros(len(doc_freqs), np.int32)
    stack = []
    candidate_items = None
    while len(unvisited) > (not stack):
        if not stack:
            stack, unvisited = [unvisited[-1]], unvisited[:-1]
        if candidate_items is None:
            candidate_items = items[
                concat_ranges(starts[unvisited], shared_counts[unvisited])
            ]
            offsets = lengths_to_offsets(shared_counts[unvisited])
        row = stack.pop()
        row_items = items[starts[row] : starts[row + 1]]
        item_mask[row_items] = 1
        intersection_sizes = np.add.reduceat(
            item_mask.take(candidate_items[: offsets[len(unvisited)]]),
            offsets[: len(unvisited)],
            dtype=np.int32,
        )
        item_mask[row_items] = 0
        is_similar = (100 + threshold_pct) * intersection_sizes.astype(
            np.int64
        ) >= threshold_pct * (sizes[unvisited] + sizes[row])
        if is_similar.any():
            yield from ((row, neighbor) for neighbor in unvisited[is_similar])
            stack.extend(unvisited[is_similar])
            unvisited, candidate_items = unvisited[~is_similar], None


def _tokenize_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, the start and end byte positions of the words, and each text's word offsets."""
    data, offsets = flatten_utf8(texts)
    data = np.insert(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets[1:], ord(" ")
    )
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
    return (
        data,
        boundaries[::2],
        boundaries[1::2],
        np.searchsorted(boundaries[::2], offsets + np.arange(len(offsets))),
    )


def _build_shingles(
    words: np.ndarray,
    offsets: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    n_words = np.diff(offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    n_shingles = np.maximum(n_words + padding - width + 1, 0)
    shingle_starts = concat_ranges(
        lengths_to_offsets(n_words + padding)[:-1], n_shingles
    )
    shingles = words[shingle_starts]
    for step in range(1, width):
        shingles = combine(shingles, words[shingle_starts + step])
    return shingles, lengths_to_offsets(n_shingles)


def _to_shingle_sets(
    items: np.ndarray, offsets: np.ndarray, item_bits: np.uint64
) -> ShingleSets:
    keys = distinct(owners(offsets, np.uint64) << item_bits | items)
    rows = keys >> item_bits
    return ShingleSets(
        keys ^ (rows << item_bits),
        np.searchsorted(rows, np.arange(len(offsets), dtype=np.uint64)),
    )
