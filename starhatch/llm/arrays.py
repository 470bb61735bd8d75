"""Vectorized NumPy helpers for ragged arrays, stored as a flat array of values plus offsets.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Hashes are unsigned and wrap around on overflow.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MAX_POLYNOMIAL_SPAN = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array, returning a mask of the keys found and their indices in the array."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_keys(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that are reproducible from the seed across NumPy versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * ODD_MULTIPLIER + np.uint64(seed)
    )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each ``values[start:end]``.

    Short spans use a polynomial hash computed in a single pass. Long spans are hashed individually with XXH3, because
    patterns such as the Thue-Morse sequence cause collisions in any polynomial hash modulo a power of two.
    """
    powers = np.cumprod(np.full(len(values) + 1, ODD_MULTIPLIER))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    inverse = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    lengths = (ends - starts).astype(np.uint64)
    hashes = mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse
        + lengths
    )
    for span in np.flatnonzero(lengths > _MAX_POLYNOMIAL_SPAN):
        hashes[span] = xxh3_64_intdigest(values[starts[span] : ends[span]].tobytes())
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every sliding window of ``width`` values by repeated doubling."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = elements = values.astype(np.uint64)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(int(ODD_MULTIPLIER), current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * ODD_MULTIPLIER + elements[current_width:]
            current_width += 1
    return mix64(hashes)
