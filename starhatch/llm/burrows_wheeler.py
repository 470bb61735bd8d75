"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

Each shard is treated as cyclic, so it needs no end marker. Its rotations are sorted once, and only up to the
longest prefix of interest. The merge uses only the BWTs and never compares or sorts rotations. See Holt and
McMillan, "Merging of multi-string BWTs with applications" (2014), and for longest common prefixes (LCPs), Egidi and
Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017).
"""

from collections.abc import Sequence

import numpy as np

from starhatch.llm.arrays import changes, lengths_to_offsets

# At this shard size, three ranks and a position fit into one 64-bit sort key.
RANK_BITS = 16
SHARD_BYTES = 1 << 15

_ROW_BITS = 27


def compute_bwt(shard: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT and the start offset of each row, with rotations sorted by at least ``depth`` bytes."""
    ranks = shard.astype(np.uint64)
    positions = np.arange(len(shard), dtype=np.uint64)
    prefix_len = 1
    bits = 8
    while True:
        ranks_per_key = (64 - RANK_BITS) // bits
        keys = np.zeros(len(shard), np.uint64)
        for i in range(ranks_per_key):
            keys = keys << bits | np.roll(ranks, -i * prefix_len)
        keys = np.sort(keys << RANK_BITS | positions)
        starts = keys.astype(np.uint16).astype(np.intp)
        prefix_len = prefix_len * ranks_per_key
        bits = RANK_BITS
        if prefix_len >= depth:
            return shard[starts - 1], starts
        ranks[starts] = np.cumsum(changes(keys >> RANK_BITS)) - 1


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the concatenated BWTs in merged order, and each row's LCP with the previous row.

    The interleave starts as the concatenation of the shards. Each pass stably sorts the rows by symbol and maps
    each to the rotation starting one byte earlier (LF mapping), which refines an order on ``h`` bytes into one on
    ``h + 1``. Adjacent rows stay in the same block if they shared both a block and a symbol, and the number of
    passes they stay together is their LCP. The order and LCP values are exact up to ``depth``.
    """
    symbols = np.concatenate(bwts)
    lf_mapping = np.empty(len(symbols), np.int64)
    for offset, bwt in zip(lengths_to_offsets([len(bwt) for bwt in bwts]), bwts):
        lf_mapping[offset + np.argsort(bwt, kind="stable")] = np.arange(
            offset, offset + len(bwt)
        )
    # Pack each row's symbol, block and LF target into one integer, so each pass reorders only one array.
    packed = symbols.astype(np.int64) << 2 * _ROW_BITS | lf_mapping
    rows = np.arange(len(symbols))
    blocks = np.zeros(len(symbols), np.int64)
    lcp = np.zeros(len(symbols), np.uint16)
    for _ in range(depth):
        entries = packed.take(rows)
        entries |= blocks << _ROW_BITS
        entries = entries.take(
            np.argsort((entries >> 2 * _ROW_BITS).astype(np.uint8), kind="stable")
        )
        is_block_start = changes(entries >> _ROW_BITS)
        rows = entries & ((1 << _ROW_BITS) - 1)
        blocks = np.cumsum(is_block_start.astype(np.int64))
        lcp += ~is_block_start
        if blocks[-1] == len(blocks):
            break
    return rows, lcp


def min_over_equal_windows(
    data: np.ndarray, values: np.ndarray, width: int
) -> np.ndarray:
    """For each window of ``width`` bytes, return the minimum of ``values`` over all identical windows.

    Identical windows form an interval of merged rows in which the LCP never drops below ``width``.
    Shards overlap so that every window is fully contained in one of them. Rotations that wrap around are ignored.
    """
    bwts, shard_window_ids = [], []
    for offset in range(0, len(values), SHARD_BYTES):
        n_windows = min(SHARD_BYTES, len(values) - offset)
        bwt, starts = compute_bwt(data[offset : offset + n_windows + width - 1], width)
        bwts.append(bwt)
        shard_window_ids.append(
            np.where(starts < n_windows, offset + starts, len(values))
        )
    rows, lcp = merge(bwts, width)
    window_ids = np.concatenate(shard_window_ids)[rows]
    boundaries = np.flatnonzero(lcp < width)
    minima = np.append(values, np.iinfo(values.dtype).max)
    minima[window_ids] = np.repeat(
        np.minimum.reduceat(minima[window_ids], boundaries),
        np.diff(boundaries, append=len(rows)),
    )
    return minima[:-1]
