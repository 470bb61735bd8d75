"""Find candidate duplicate passages in a corpus and assign grouping keys that co-locate identical windows.

A window's anchor is its minimizer: the half-width substring with the smallest hash. Identical windows have the same
anchor, and about a dozen consecutive windows usually share one. Only anchors are exchanged between blocks, since a
window whose anchor appears in no other document cannot be a duplicate. Each shared anchor is assigned a route, a
grouping key derived from one of its occurrences, so that the anchors of a copied passage mostly get the same route
and the passage is shuffled as a unit.

Documents are hash-partitioned into blocks and anchors into buckets, both of bounded size. A block reports each anchor
at most twice, however often it occurs. Anchor hash collisions only produce extra candidate passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from starhatch.llm.arrays import (
    changes,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    runs,
    window_hashes,
)
from starhatch.llm.blocks import to_binary_array, iter_text_blocks, flatten_utf8
from starhatch.llm.frames import get_shuffle_partitions

BLOCK_TEXT_BYTES = 8 << 20
BUCKET_TEXT_BYTES = 16 << 20
WINDOWS_PER_ROUTE = 512

_ENTRIES_SCHEMA = "block bigint, bucket bigint, entries binary"
_PASSAGES_SCHEMA = (
    "doc_id bigint, variant bigint, start bigint, route bigint, passage binary"
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: row index, first window offset, window count and anchor."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def find_shared_passages(texts: DataFrame, width: int) -> DataFrame:
    """Find passages covering every ``width``-byte window shared by two rows of (doc_id, variant, text).

    Returns one row per passage with ``doc_id``, ``variant``, ``start``, ``route`` and the ``passage`` bytes.
    Identical windows fall in passages with the same route.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    exchange = _AnchorExchange(
        width, max(n_partitions, total_bytes // BUCKET_TEXT_BYTES)
    )
    block_id = pmod(
        xxhash64("doc_id", "variant"),
        lit(max(n_partitions, total_bytes // BLOCK_TEXT_BYTES)),
    )
    blocks = texts.withColumn("block", block_id)
    reports = blocks.groupBy("block").applyInArrow(
        lambda table: exchange.report(table), _ENTRIES_SCHEMA
    )
    shared_anchors = reports.groupBy("bucket").applyInArrow(
        _resolve_shared_anchors, _ENTRIES_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(shared_anchors.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda table, anchors: exchange.passages(table, anchors), _PASSAGES_SCHEMA
    )


@dataclass(frozen=True)
class _AnchorExchange:
    """The two per-block steps of the exchange: reporting anchors and extracting passages.

    An anchor packs a bucket id and a 32-bit fingerprint. An entry packs that fingerprint and a 32-bit route.
    """

    width: int
    n_buckets: int

    def report(self, block: pa.Table) -> pa.Table:
        """Emit the block's anchors and proposed routes by bucket. Anchors in multiple documents are emitted twice."""
        anchors, routes, doc_hashes = [], [], []
        for batch in iter_text_blocks(block.to_batches()):
            anchor_runs = self._stretches(*flatten_utf8(batch["text"]))
            doc_hash = mix64(batch["doc_id"].to_numpy().view(np.uint64))[
                anchor_runs.row
            ]
            anchors.append(anchor_runs.anchor)
            routes.append(
                (doc_hash + (anchor_runs.start // WINDOWS_PER_ROUTE).astype(np.uint64))
                & _LOW_32_MASK
            )
            doc_hashes.append(doc_hash)
        order = np.argsort(np.concatenate(anchors))
        anchor, route, doc_hash = (
            np.concatenate(column)[order] for column in (anchors, routes, doc_hashes)
        )
        group_starts, _ = runs(anchor)
        repeats = 1 + (
            np.minimum.reduceat(doc_hash, group_starts)
            != np.maximum.reduceat(doc_hash, group_starts)
        )
        anchor = np.repeat(anchor[group_starts], repeats)
        route = np.repeat(np.minimum.reduceat(route, group_starts), repeats)
        bucket_starts, counts = runs(anchor >> 32)
        return pa.table(
            {
                "block": np.full(len(bucket_starts), block["block"][0].as_py()),
                "bucket": (anchor[bucket_starts] >> 32).astype(np.int64),
                "entries": to_binary_array(
                    anchor << 32 | route, lengths_to_offsets(counts)
                ),
            }
        )

    def passages(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Merge the block's windows that have shared anchors into passages, each with a single route."""
        entries, offsets = _entries(shared_anchors)
        anchors = (
            shared_anchors["bucket"].to_numpy().astype(np.uint64)[owners(offsets)] << 32
            | entries >> 32
        )
        order = np.argsort(anchors)
        routes = (entries[order] & _LOW_32_MASK).astype(np.int64)
        return pa.Table.from_batches(self._cut(block, anchors[order], routes))

    def _cut(
        self, block: pa.Table, anchors: np.ndarray, routes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(block.to_batches()):
            data, offsets = flatten_utf8(batch["text"])
            anchor_runs = self._stretches(data, offsets)
            is_shared, indices = lookup_sorted(anchors, anchor_runs.anchor)
            row, start, count, _ = (column[is_shared] for column in anchor_runs)
            # Gaps and islands: start minus the cumulative window count is constant only across contiguous runs.
            group_starts, _ = runs(
                row, routes[indices], start - lengths_to_offsets(count)[:-1]
            )
            n_windows = np.add.reduceat(count, group_starts)
            n_passages = -(-n_windows // (2 * WINDOWS_PER_ROUTE))
            first_run = np.repeat(group_starts, n_passages)
            window_offset = concat_ranges(0, n_passages) * 2 * WINDOWS_PER_ROUTE
            lengths = (
                np.minimum(
                    np.repeat(n_windows, n_passages) - window_offset,
                    2 * WINDOWS_PER_ROUTE,
                )
                + self.width
                - 1
            )
            row = row[first_run]
            start = start[first_run] + window_offset
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "variant": batch["variant"].take(row),
                    "start": start,
                    "route": routes[indices[first_run]],
                    "passage": to_binary_array(
                        data[concat_ranges(offsets[row] + start, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    def _stretches(self, data: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        min_hashes = window_hashes(data, -(-self.width // 2))
        span, target_span = 1, self.width // 2 + 1
        while step := min(span, target_span - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        ends = offsets[1:] - self.width + 1
        boundaries = np.concatenate([offsets, ends])
        is_run_start = changes(min_hashes)
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(min_hashes))]] = (
            True
        )
        starts = np.flatnonzero(is_run_start)
        counts, rows = np.diff(starts, append=len(min_hashes)), owners(
            np.searchsorted(starts, offsets)
        )
        starts, counts, rows = (
            column[starts < ends[rows]] for column in (starts, counts, rows)
        )
        hashes = mix64(min_hashes[starts])
        buckets = (hashes >> 32) * np.uint64(self.n_buckets) >> 32
        return _AnchorRuns(
            rows, starts - offsets[rows], counts, buckets << 32 | hashes & _LOW_32_MASK
        )


def _resolve_shared_anchors(reports: pa.Table) -> pa.Table:
    """Return each block's anchors that were reported more than once in this bucket, with the minimum proposed route."""
    entries, offsets = _entries(reports)
    order = np.argsort(entries)
    group_starts, counts = runs(entries[order] >> 32)
    resolved = np.empty_like(entries)
    is_shared = np.empty(len(entries), bool)
    resolved[order], is_shared[order] = np.repeat(
        entries[order[group_starts]], counts
    ), np.repeat(counts > 1, counts)
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    shared_anchors = reports.select(["block", "bucket"]).append_column(
        "entries", to_binary_array(resolved[is_shared], shared_offsets)
    )
    return shared_anchors.filter(np.diff(shared_offsets) > 0)


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_utf8(table["entries"].combine_chunks())
    return data.view(np.uint64), offsets // 8
