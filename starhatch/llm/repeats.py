"""Exact substring deduplication: remove fixed-length substrings that already occur in an earlier document.

``anchors`` filters the corpus to candidate passages and assigns identical windows to the same route. The distinct
passages of each route are split into shards, and the shards' Burrows-Wheeler transforms are merged. The merged
intervals identify the first document containing each window, and the window is removed from all later documents.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from starhatch.llm.anchors import find_shared_passages
from starhatch.llm.arrays import (
    changes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    runs,
)
from starhatch.llm.blocks import (
    to_binary_array,
    byte_lengths,
    bounded_slices,
    to_list_array,
    make_text_udf,
    flatten_utf8,
    rebatch_by_group,
)
from starhatch.llm.burrows_wheeler import SHARD_BYTES, min_over_equal_windows
from starhatch.llm.frames import materialize_large
from starhatch.operators.joins import Lookup, lookup_join

MAX_ROUTE_BYTES = 1 << 20

_BYTES_PER_MERGE = 2 * SHARD_BYTES
_MAX_DOC_ID = np.iinfo(np.int64).max
_FIRST_OCCURRENCES_SCHEMA = (
    "key binary, runs array<struct<offset: bigint, count: bigint, first_id: bigint>>"
)
_REMOVAL_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 50, most_route_bytes: int = MAX_ROUTE_BYTES
) -> DataFrame:
    """Add or replace ``removed`` (maximal duplicate byte spans as (start, end)) and ``kept`` (the remaining bytes).

    A byte of the UTF-8 text is removed if it is part of a ``width``-byte substring that also occurs in a document
    with a smaller ``doc_id``. Substrings are matched against the original input and never cross document
    boundaries. A removal may split a multi-byte character.

    All rows are preserved, and null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and null ids sort last. ``most_route_bytes`` limits memory per merge and does not affect the result.
    """
    if not 1 <= width <= SHARD_BYTES:
        raise ValueError(f"width must be between 1 and {SHARD_BYTES}")
    key_cols = [
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("doc_id"),
        xxhash64("text").alias("variant"),
    ]
    passages = find_shared_passages(
        docs.select(*key_cols, col("text").cast("binary").alias("text")), width
    )
    passages = materialize_large(
        passages.withColumn("key", unhex(substring(sha2("passage", 256), 1, 32)))
    )
    passage_runs = lookup_join(
        passages.drop("route", "passage"),
        _find_first_occurrences(passages, width, most_route_bytes),
        ["key"],
    )
    start = col("start") + col("offset")
    span = struct(
        start.alias("start"), (start + col("count") + (width - 1)).alias("end")
    )
    duplicate_spans = (
        passage_runs.select("doc_id", "variant", "start", inline("runs"))
        .filter(col("first_id") < col("doc_id"))
        .groupBy("doc_id", "variant")
        .agg(collect_set(span).alias("spans"))
    )
    docs_with_spans = docs.select(*key_cols, struct("*").alias("row")).join(
        materialize_large(duplicate_spans), ["doc_id", "variant"], "left"
    )
    removal = make_text_udf(lambda blocks: map(_cut, blocks), _REMOVAL_SCHEMA)(
        struct(col("row.text").alias("text"), "spans")
    )
    output_row = (
        col("row")
        .withField("removed", col("cut.removed"))
        .withField("kept", col("cut.kept"))
    )
    return (
        docs_with_spans.select("row", removal.alias("cut"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _find_first_occurrences(
    passages: DataFrame, width: int, most_route_bytes: int
) -> DataFrame:
    """Group each distinct passage's windows into ``runs`` that first occur in the same document, ``first_id``."""
    distinct_passages = materialize_large(
        passages.groupBy("route", "key", "passage").agg(F.min("doc_id").alias("doc_id"))
    )
    route_sizes = distinct_passages.groupBy("route").agg(
        F.sum(octet_length("passage")).alias("n_bytes")
    )
    skewed_routes = Lookup.of(
        route_sizes.filter(col("n_bytes") > most_route_bytes).select("route"), ["route"]
    )
    partitioned = (
        skewed_routes.join(distinct_passages, "left_anti")
        .repartition("route")
        .sortWithinPartitions("route")
    )
    merged = partitioned.mapInArrow(
        lambda batches: _merge_routes(batches, width), _FIRST_OCCURRENCES_SCHEMA
    )
    if skewed_routes.table.isEmpty():
        return merged
    return merged.unionByName(
        _first_occurrences_by_window(
            skewed_routes.join(distinct_passages, "left_semi"), width
        )
    )


def _merge_routes(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "route"):
        starts, counts = runs(batch["route"].to_numpy())
        route_offsets = lengths_to_offsets(counts)
        for route_slice in bounded_slices(
            np.add.reduceat(byte_lengths(batch["passage"]), starts), _BYTES_PER_MERGE
        ):
            yield _first_occurrences_by_merge(
                batch[
                    route_offsets[route_slice.start] : route_offsets[route_slice.stop]
                ],
                width,
            )


def _first_occurrences_by_merge(passages: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, offsets = flatten_utf8(passages["passage"])
    n_windows = np.diff(offsets) - width + 1
    window_starts = concat_ranges(offsets[:-1], n_windows)
    passage_indices = owners(lengths_to_offsets(n_windows))
    # Windows that cross a passage boundary belong to no document, so they keep the sentinel id.
    window_doc_ids = np.full(len(data) - width + 1, _MAX_DOC_ID)
    window_doc_ids[window_starts] = passages["doc_id"].to_numpy()[passage_indices]
    first_ids = min_over_equal_windows(data, window_doc_ids, width)[window_starts]
    starts, counts = runs(passage_indices, first_ids)
    fields = [
        window_starts[starts] - offsets[passage_indices[starts]],
        counts,
        first_ids[starts],
    ]
    run_structs = pa.StructArray.from_arrays(fields, ["offset", "count", "first_id"])
    run_offsets = np.searchsorted(passage_indices[starts], np.arange(len(offsets)))
    return pa.record_batch(
        {"key": passages["key"], "runs": to_list_array(run_structs, run_offsets)}
    )


def _first_occurrences_by_window(passages: DataFrame, width: int) -> DataFrame:
    """Find first occurrences by grouping on each window, for routes of common phrases that are too large to merge."""

    def window_at(offset: Column) -> Column:
        return substring("passage", offset + 1, width)

    window_array = transform(
        sequence(lit(0), octet_length("passage") - width), window_at
    )
    windows = passages.select(
        "key", "doc_id", posexplode(window_array).alias("offset", "window")
    )
    first_occurrences = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"))
    run = struct(
        col("offset").cast("bigint").alias("offset"),
        lit(1).cast("bigint").alias("count"),
        "first_id",
    )
    return (
        lookup_join(windows.drop("doc_id"), first_occurrences, ["window"])
        .groupBy("key")
        .agg(collect_list(run).alias("runs"))
    )


def _cut(rows: pa.StructArray) -> pa.StructArray:
    """Merge overlapping or adjacent spans and remove them from each text."""
    data, offsets = flatten_utf8(rows.field("text"))
    spans = rows.field("spans")
    row_indices = owners(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        offsets[row_indices] + field.to_numpy() for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    group_starts = np.flatnonzero(changes(row_indices) | (starts > np.roll(ends, 1)))
    row_indices, starts, ends = (
        row_indices[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    remaining_bytes = to_binary_array(
        np.delete(data, concat_ranges(starts, ends - starts)),
        offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    return pa.StructArray.from_arrays(
        [to_list_array(removed_spans, span_offsets), remaining_bytes],
        ["removed", "kept"],
    )
