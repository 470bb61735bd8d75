"""Order MinHash fingerprints, which reflect edit distance as well as content overlap.

Each k-mer is tagged with its occurrence index, so repeated k-mers count separately. For each hash function, the
tagged k-mers with the smallest hashes are sorted by their position in the text, and the resulting tuple is hashed
into one coordinate. Two texts match in a coordinate only if they select the same k-mers in the same order.
See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, substring

from starhatch.llm.arrays import (
    ODD_MULTIPLIER,
    changes,
    mix64,
    random_keys,
    window_hashes,
)
from starhatch.llm.blocks import (
    to_binary_array,
    flatten_code_points,
    strings,
    make_text_udf,
)

COORDINATE_BYTES = 4

_KMER_BATCH_SIZE = 2048
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)
_SELECTED_SENTINEL = np.iinfo(np.uint32).max
# Unicode noncharacter used to pad texts that are too short for one tuple.
_PAD_CHAR = "\uffff"


@dataclass(frozen=True)
class OrderMinHash:
    """Hasher that fingerprints a text using ``coordinates`` tuples of ``tuple_size`` k-mers of ``k`` code points."""

    k: int = 6
    tuple_size: int = 2
    coordinates: int = 64
    seed: int = 0

    def of(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as a binary column with four bytes per coordinate.

        Identical texts have identical fingerprints, and nulls are treated as empty strings. Texts too short for a
        tuple match only identical texts. Runtime is linear in the length of the text.
        """
        return make_text_udf(lambda blocks: map(self.signatures, blocks), "binary")(
            text
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching coordinates, or 0 if either is null."""

        def coordinate_matches(coordinate: Column) -> Column:
            position = coordinate * COORDINATE_BYTES + 1
            return substring(left, position, COORDINATE_BYTES) == substring(
                right, position, COORDINATE_BYTES
            )

        return (
            size(
                F.filter(
                    sequence(lit(0), lit(self.coordinates - 1)), coordinate_matches
                )
            )
            / self.coordinates
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprints for one block of texts."""
        code_points, offsets = flatten_code_points(
            [
                text.ljust(self.k + self.tuple_size - 1, _PAD_CHAR)
                for text in strings(texts)
            ]
        )
        kmers = window_hashes(code_points, self.k)
        multipliers = random_keys(self.coordinates, self.seed).astype(np.uint32)[
            :, None
        ] | np.uint32(1)
        selected_indices = [
            start
            + self._minimal(
                _hash_kmer_occurrences(kmers[start : end - self.k + 1]), multipliers
            )
            for start, end in zip(offsets[:-1], offsets[1:])
        ]
        tuples = kmers[np.sort(selected_indices, axis=2)].reshape(-1, self.tuple_size)
        hashes = np.zeros(len(tuples), np.uint64)
        for column in tuples.T:
            hashes = mix64(hashes * ODD_MULTIPLIER + column)
        return to_binary_array(
            hashes.astype("<u4"), np.arange(len(texts) + 1) * self.coordinates
        )

    def _minimal(self, hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the indices of the ``tuple_size`` smallest values under each hash function.

        Long texts are processed in batches, followed by a final selection over the per-batch candidates.
        """
        candidates = np.hstack(
            [
                start
                + _smallest_k_indices(
                    multipliers * hashes[start : start + _KMER_BATCH_SIZE],
                    self.tuple_size,
                )
                for start in range(0, len(hashes), _KMER_BATCH_SIZE)
            ]
        )
        if candidates.shape[1] == self.tuple_size:
            return candidates
        return np.take_along_axis(
            candidates,
            _smallest_k_indices(multipliers * hashes[candidates], self.tuple_size),
            axis=1,
        )


def with_fingerprints(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace ``fingerprint``, computed from ``text`` without a shuffle. Keeps all rows, including duplicates."""
    return docs.withColumn("fingerprint", hasher.of("text"))


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each k-mer combined with its number of previous occurrences."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers & _HIGH_32_MASK | positions)
    kmer_keys = sorted_keys & _HIGH_32_MASK
    occurrence_index = positions - np.maximum.accumulate(positions * changes(kmer_keys))
    hashes = np.empty(len(kmers), np.uint32)
    hashes[(sorted_keys ^ kmer_keys).view(np.int64)] = mix64(
        kmer_keys | occurrence_index
    ).astype(np.uint32)
    return hashes


def _smallest_k_indices(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of up to ``k`` smallest values per row. Overwrites those values in ``hashes``."""
    rows = np.arange(len(hashes))
    indices = np.empty((len(hashes), min(k, hashes.shape[1])), np.int64)
    for column in indices.T:
        column[:] = hashes.argmin(axis=1)
        hashes[rows, column] = _SELECTED_SENTINEL
    return indices
