"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

Documents with identical words are deduplicated first. The rest are bucketed by the bands of their sketches.
Buckets with the same minimum document id (the pivot) are merged into one neighbourhood, so each text is shuffled once
per neighbourhood instead of once per candidate pair. Candidates are verified on their full shingle sets, and only a
spanning forest of the similarity graph is emitted.

A neighbourhood too large for one task is split into parts, which resolves a near-duplicate cluster of any size.
If it still spans multiple components, as happens when many documents share a passage, its members are rebucketed by
their rarest shingles (prefix filtering), which loses no edges. Anything still too large is compared across parts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starhatch.llm.arrays import mix64, random_keys, runs
from starhatch.llm.blocks import (
    byte_lengths,
    to_list_array,
    iter_text_blocks,
    make_text_udf,
    rebatch_by_group,
)
from starhatch.llm.frames import select_id_and_text, materialize_large
from starhatch.llm.shingles import (
    exact_shingle_sets,
    hashed_shingle_sets,
    similarity_sketches,
    find_spanning_edges,
    word_digests,
)
from starhatch.operators.copies import KeyFilter, find_duplicate_keys
from starhatch.operators.graph import connected_components
from starhatch.operators.joins import lookup_join, with_group_totals

_SKETCH_BLOCK_BYTES = 256 << 10
_SKETCH_SCHEMA = "doc_id bigint, n_bytes bigint, n_shingles bigint, digest binary, buckets array<bigint>"
_TILE_KEYS = ("pivot", "part", "other_part")


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    The default banding has a false negative rate of about 5 per million at exactly 80 percent similarity, and a
    thousand times lower at 85 percent. ``part_bytes`` sets how much text one task compares at once; it does not
    affect which documents match.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_width: int = 6
    part_bytes: int = 4 << 20


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Texts that are
    null or have no words never match. Rows that share an id count as one document, which can match through any of
    its texts. Rows with a null id are kept and have a null component. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    sketches = materialize_large(
        texts.mapInArrow(
            lambda batches: _compute_sketches(batches, config), _SKETCH_SCHEMA
        )
    )
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    eligible = eligible.withColumn("set", struct("doc_id", "n_bytes", "buckets"))
    deduped = materialize_large(
        eligible.groupBy("digest")
        .agg(min_by("set", "doc_id").alias("set"))
        .select("set.*")
    )
    banded = deduped.select("doc_id", "n_bytes", explode("buckets").alias("bucket"))
    exact_edges = with_group_totals(
        eligible, ["digest"], F.count("*") > 1, other=F.min("doc_id")
    ).select("doc_id", "other")
    groups = _compute_components(
        _find_similarity_edges(banded, texts, config).union(exact_edges)
    )
    labelled = sketches.join(
        with_group_totals(groups, ["component"], component_id=F.min("doc_id")),
        "doc_id",
        "left",
    )
    component_id = coalesce("component_id", "doc_id")
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row for the smallest id in each near-duplicate group, plus all rows with a null id.

    Among rows that share an id, the one with the longest text is kept; ties are broken by row hash.
    """
    ids_to_drop = (
        near_duplicate_groups(docs, config)
        .filter(~col("kept"))
        .select("doc_id")
        .distinct()
    )
    rows = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    keyed = rows.filter(col("doc_id").isNotNull())
    duplicate_rows, unique_rows = find_duplicate_keys(keyed, ["doc_id"]).split(keyed)
    sort_key = struct(length("row.text"), xxhash64(col("row").cast("string")))
    keyed = unique_rows.unionByName(
        duplicate_rows.groupBy("doc_id").agg(max_by("row", sort_key).alias("row"))
    )
    deduped = lookup_join(keyed, ids_to_drop, ["doc_id"], "left_anti").unionByName(
        rows.filter(col("doc_id").isNull())
    )
    return deduped.select("row.*")


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    size = config.bands * config.band_width
    multipliers = random_keys(size, seed=2) | np.uint64(1)
    for block in iter_text_blocks(batches, _SKETCH_BLOCK_BYTES):
        shingles = hashed_shingle_sets(block["text"], config.shingle_words)
        bands = (
            (mix64(similarity_sketches(shingles, size)) * multipliers)
            .reshape(-1, config.band_width)
            .sum(axis=1)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": byte_lengths(block["text"]).astype(np.int64),
                "n_shingles": np.diff(shingles.offsets),
                "digest": word_digests(block["text"]),
                "buckets": to_list_array(
                    bands.view(np.int64), np.arange(len(block) + 1) * config.bands
                ),
            }
        )


def _find_similarity_edges(
    banded: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges that connect every pair of similar documents sharing a bucket."""
    members = _build_neighbourhoods(
        banded.withColumn("component", col("doc_id")), config
    )
    edges = _verify_candidates(_single_part_tiles(members), texts, config)
    if (unresolved := _find_unresolved_members(members, edges)) is None:
        return edges
    members = _build_neighbourhoods(
        _bucket_by_rare_shingles(unresolved, texts, config), config
    )
    edges = edges.union(_verify_candidates(_single_part_tiles(members), texts, config))
    if (unresolved := _find_unresolved_members(members, edges)) is None:
        return edges
    return edges.union(
        _verify_candidates(_cross_part_tiles(unresolved, config), texts, config)
    )


def _build_neighbourhoods(bucketed: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group the members of multi-component buckets by ``pivot`` and assign each to one of ``n_parts`` parts."""
    candidates = with_group_totals(
        bucketed, ["bucket"], _spans_multiple_components(), pivot=F.min("doc_id")
    )
    return _assign_parts(
        materialize_large(candidates.select("pivot", "doc_id", "n_bytes").distinct()),
        config,
    )


def _assign_parts(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_parts = least(ceil(F.sum("n_bytes") / config.part_bytes), F.count("*"))
    with_n_parts = with_group_totals(
        members, ["pivot"], n_parts > 1, "left", n_parts=n_parts
    ).fillna({"n_parts": 1})
    return with_n_parts.withColumn(
        "part", pmod(xxhash64("pivot", "doc_id"), col("n_parts"))
    )


def _single_part_tiles(members: DataFrame) -> DataFrame:
    """Build one comparison tile per part. The pivot is replicated to every part to connect its near-duplicates."""
    parts = when(col("doc_id") == col("pivot"), _all_part_ids()).otherwise(
        array("part")
    )
    return members.select("doc_id", "pivot", explode(parts).alias("part")).withColumn(
        "other_part", col("part")
    )


def _find_unresolved_members(members: DataFrame, edges: DataFrame) -> DataFrame | None:
    """Return the members, with ``component``, of split neighbourhoods that still span multiple components, or None."""
    split_members = members.filter(col("n_parts") > 1)
    if split_members.isEmpty():
        return None
    labelled = split_members.join(_compute_components(edges), "doc_id", "left")
    labelled = materialize_large(
        labelled.withColumn("component", coalesce("component", "doc_id"))
    )
    unresolved = materialize_large(
        with_group_totals(labelled, ["pivot"], _spans_multiple_components())
    )
    return None if unresolved.isEmpty() else unresolved


def _bucket_by_rare_shingles(
    unresolved: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Bucket each member by its rarest shingles (prefix filtering).

    The prefix has one more shingle than a matching set can be missing, so matching sets always share a bucket.
    """

    def hash_shingles(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingle_sets in (
            hashed_shingle_sets(block, config.shingle_words) for block in blocks
        ):
            yield to_list_array(shingle_sets.items.view(np.int64), shingle_sets.offsets)

    cols = ["doc_id", "n_bytes", "component"]
    shingles = make_text_udf(hash_shingles, "array<bigint>")("text")
    with_texts = _join_texts(unresolved.select(*cols).distinct(), texts)
    exploded = materialize_large(
        with_texts.select(
            *cols, xxhash64("text").alias("variant"), explode(shingles).alias("bucket")
        )
    )
    with_counts = with_group_totals(
        exploded, ["bucket"], F.count("*") > 1, "left", count=F.count("*")
    )
    by_rarity = sort_array(collect_list(struct("count", "bucket"))).alias("by_rarity")
    sorted_sets = with_counts.groupBy(*cols, "variant").agg(by_rarity)
    prefix = expr(
        f"slice(by_rarity, 1, size(by_rarity) * {100 - config.percent}L div 100 + 1)"
    )
    return materialize_large(
        sorted_sets.select(*cols, inline(prefix))
        .filter(col("count").isNotNull())
        .drop("count")
    )


def _cross_part_tiles(unresolved: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build tiles that compare each member outside a neighbourhood's largest component with all of its members."""
    component_sizes = unresolved.groupBy("pivot", "component").count()
    largest = component_sizes.groupBy("pivot").agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    remaining = lookup_join(unresolved, largest, ["pivot", "component"], "left_anti")
    remaining_parts = _assign_parts(
        materialize_large(remaining.select("pivot", "doc_id", "n_bytes")), config
    )

    def replicate_across_parts(df: DataFrame, other: DataFrame) -> DataFrame:
        part_counts = other.select("pivot", "n_parts").distinct()
        return lookup_join(df.drop("n_parts"), part_counts, ["pivot"]).withColumn(
            "other_part", explode(_all_part_ids())
        )

    left = replicate_across_parts(remaining_parts, unresolved).select(
        "doc_id", "pivot", "part", "other_part"
    )
    right = replicate_across_parts(unresolved, remaining_parts).select(
        "doc_id", "pivot", "other_part", "part"
    )
    return materialize_large(left.union(right).distinct())


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each tile and return a spanning forest of the matching pairs."""

    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, *_TILE_KEYS):
            ids, pairs = batch["doc_id"].to_numpy(), []
            for start, count in zip(
                *runs(*(batch[key].to_numpy() for key in _TILE_KEYS))
            ):
                shingle_sets = exact_shingle_sets(
                    batch["text"][start : start + count], config.shingle_words
                )
                pairs += [
                    (start + i, start + j)
                    for i, j in find_spanning_edges(shingle_sets, config.percent)
                ]
            yield pa.record_batch(
                list(ids[np.array(pairs, np.intp).reshape(-1, 2).T]),
                ["doc_id", "other"],
            )

    partitioned = (
        _join_texts(tiles, texts)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    return materialize_large(
        partitioned.mapInArrow(verify_tiles, "doc_id bigint, other bigint")
    )


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join in ``text`` by ``doc_id``. A Bloom filter keeps the rest of the corpus out of the shuffle."""
    filtered_texts, _ = KeyFilter.of(members, ["doc_id"]).split(texts)
    return members.join(
        filtered_texts.repartition("doc_id").distinct().hint("merge"), "doc_id"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize_large(
        connected_components(edges).withColumnRenamed("node", "doc_id")
    )


def _spans_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _all_part_ids() -> Column:
    return sequence(lit(0).cast("bigint"), col("n_parts") - 1)
