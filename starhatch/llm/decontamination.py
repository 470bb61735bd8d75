"""Detect benchmark items in a corpus, even when their numbers, units and names have been changed.

Both sides are normalised into templates, whose token windows are joined by hash. Windows that match at the same
relative offset form an alignment. An alignment counts only if its placeholders are bound consistently: values in the
item must map one-to-one to values in the document. A Bloom filter of the benchmark windows discards non-matching
corpus windows in the task that reads them.

A window of mostly placeholders can seed an alignment only if it has the item's exact values (``VERBATIM``). With
different values (``BARE``), it can only extend an alignment that has a ``WORDED`` window.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    expr,
    flatten,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from starhatch.llm.arrays import lengths_to_offsets
from starhatch.llm.blocks import to_list_array, strings, iter_text_blocks
from starhatch.llm.canonical import BARE, WORDED, Canonicaliser
from starhatch.llm.frames import select_id_and_text, materialize_large
from starhatch.operators.joins import lookup_join

MAX_BLOOM_FILTER_WORDS = 1 << 22

_PROBE_SHIFTS = (40, 46, 52)
_WINDOWS_SCHEMA = "id bigint, variant bigint, reading int, n_tokens bigint, place bigint, key bigint, form int, slots array<bigint>"

# Returns a mask of the windows to keep, given the window size, the window keys and the token counts of their texts.
_WindowSelector = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item matches if consistent windows cover at least ``min_tokens`` of its tokens, or a ``min_share`` fraction.
    Items shorter than ``window`` must match in full, and items with fewer than ``shortest_item`` tokens are ignored.
    Consistency is 1 when item and document values map one-to-one, and decreases with each additional pairing.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.8
    shortest_item: int = 4


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row for each document and each item of ``benchmark`` (item_id, text) that it contains.

    ``variant`` is the hash of the document text, ``matched_tokens`` is the number of item tokens matched, and
    ``reparameterised`` is true if any placeholder value differs. Null, empty and very short texts on either side
    never match, and duplicate rows count once.
    """

    def is_largest_window(size: int, _: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        return np.minimum(n_tokens, config.window) == size

    items = benchmark.select(col("item_id").alias("doc_id"), "text")
    item_windows = materialize_large(
        _extract_windows(
            items, range(config.shortest_item, config.window + 1), is_largest_window
        ).distinct()
    )
    counts = dict(item_windows.groupBy(F.size("slots")).count().collect())
    doc_windows = materialize_large(
        _extract_windows(
            docs,
            sorted(counts),
            _build_bloom_filter(item_windows, sum(counts.values())),
        )
    )
    item_windows = item_windows.toDF(
        "item_id",
        "item_variant",
        "reading",
        "item_tokens",
        "item_place",
        "key",
        "form",
        "item_slots",
    )

    pair_keys = ["doc_id", "variant", "item_id"]
    group_keys = [*pair_keys, "item_variant", "reading", "item_tokens"]
    alignments = _compute_alignments(
        doc_windows.withColumnRenamed("id", "doc_id"), item_windows, group_keys
    )
    n_distinct_values = least(
        *(
            F.size(array_distinct(f"fillings.{side}"))
            for side in ("item_slots", "slots")
        )
    )
    is_reparameterised = exists(
        "fillings", lambda slot: slot["item_slots"] != slot["slots"]
    )
    coverage = (
        alignments.filter(
            n_distinct_values >= config.min_consistency * F.size("fillings")
        )
        .groupBy(*group_keys)
        .agg(
            F.size(_collect_array_union(col("tokens"))).alias("matched_tokens"),
            F.max(is_reparameterised).alias("reparameterised"),
        )
    )
    meets_threshold = col("matched_tokens") >= least(
        lit(config.min_tokens), config.min_share * col("item_tokens")
    )
    max_aggs = (
        F.max(name).alias(name) for name in ("matched_tokens", "reparameterised")
    )
    return coverage.filter(meets_threshold).groupBy(*pair_keys).agg(*max_aggs)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the ``matches`` from ``find_benchmark_matches`` for each row.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Other input columns are ignored.
    """
    match = struct("item_id", "matched_tokens", "reparameterised")
    matched_pairs = find_benchmark_matches(docs, benchmark, config)
    matches_by_doc = matched_pairs.groupBy(_row_key(col("variant"))).agg(
        sort_array(collect_list(match)).alias("matches")
    )
    keyed_docs = materialize_large(
        select_id_and_text(docs).select("doc_id", _row_key(xxhash64("text")))
    )
    matches = coalesce("matches", array())
    return lookup_join(keyed_docs, matches_by_doc, ["identity"], "left").select(
        "doc_id",
        (F.size(matches) > 0).alias("contaminated"),
        F.size(matches).alias("n_items"),
        matches.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, leaving the remaining rows unchanged."""
    contaminated_keys = (
        find_benchmark_matches(docs, benchmark, config)
        .select(_row_key(col("variant")))
        .distinct()
    )
    keyed_docs = docs.select(_row_key(xxhash64("text")), struct("*").alias("row"))
    return lookup_join(keyed_docs, contaminated_keys, ["identity"], "left_anti").select(
        "row.*"
    )


def _compute_alignments(
    doc_windows: DataFrame, item_windows: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Return each alignment with the item ``tokens`` it covers and its placeholder bindings (``fillings``).

    An alignment with a ``WORDED`` window is emitted both with and without its ``BARE`` windows, so that
    inconsistently bound numbers cannot mask a match on the surrounding words.
    """
    alignment_keys = [*group_keys, "shift"]
    is_bare = col("form") == BARE
    match_cols = {
        "tokens": sequence("item_place", col("item_place") + F.size("slots") - 1),
        "fillings": F.filter(
            arrays_zip("item_slots", "slots"), lambda slot: slot["item_slots"] != 0
        ),
    }
    union_aggs = [_collect_array_union(col(name)).alias(name) for name in match_cols]
    matches = lookup_join(
        doc_windows.filter(~is_bare),
        item_windows.filter(~is_bare).drop("form"),
        ["reading", "key"],
    )
    seeds = materialize_large(
        matches.withColumns({"shift": col("place") - col("item_place"), **match_cols})
        .groupBy(*alignment_keys)
        .agg(*union_aggs, F.max(col("form") == WORDED).alias("is_worded"))
    )
    worded_seeds = seeds.filter("is_worded").drop("is_worded")

    # Look up BARE windows only at the position implied by the shift, to avoid a many-to-many join of numeric tables.
    item_join_keys = ["item_variant", "reading"]
    doc_join_keys = ["variant", "reading", "place", "key"]
    bare_item_windows = (
        item_windows.filter(is_bare)
        .select(*item_join_keys, "item_place", "key", "item_slots")
        .distinct()
    )
    bare_doc_windows = (
        doc_windows.filter(is_bare).select(*doc_join_keys, "slots").distinct()
    )
    candidates = lookup_join(
        worded_seeds.select(*alignment_keys), bare_item_windows, item_join_keys
    )
    extensions = lookup_join(
        candidates.withColumn("place", col("item_place") + col("shift")),
        bare_doc_windows,
        doc_join_keys,
    )
    extended = (
        worded_seeds.union(
            extensions.withColumns(match_cols).select(*worded_seeds.columns)
        )
        .groupBy(*alignment_keys)
        .agg(*union_aggs)
    )
    return seeds.drop("is_worded").unionByName(extended)


def _extract_windows(
    docs: DataFrame, sizes: Iterable[int], selector: _WindowSelector
) -> DataFrame:
    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for block in iter_text_blocks(batches):
            for reading, tokens in enumerate(
                canonicaliser.readings(strings(block["text"]))
            ):
                n_tokens = np.bincount(tokens.row, minlength=len(block))
                for size in sizes:
                    starts, keys, forms = tokens.window_keys(size)
                    selected = np.flatnonzero(
                        selector(size, keys, n_tokens[tokens.row[starts]])
                    )
                    rows = tokens.row[starts[selected]]
                    # Drop BARE windows from texts with no selected WORDED window, as they have nothing to extend.
                    selected = selected[
                        (forms[selected] != BARE)
                        | np.isin(rows, rows[forms[selected] == WORDED])
                    ]
                    starts, rows = starts[selected], tokens.row[starts[selected]]
                    slots = tokens.slot_values(starts, size).ravel().view(np.int64)
                    yield pa.record_batch(
                        {
                            "id": block["doc_id"].take(rows),
                            "variant": block["variant"].take(rows),
                            "reading": np.full(len(rows), reading, np.int32),
                            "n_tokens": n_tokens[rows],
                            "place": starts - lengths_to_offsets(n_tokens)[rows],
                            "key": keys[selected].view(np.int64),
                            "form": forms[selected].astype(np.int32),
                            "slots": to_list_array(
                                slots, np.arange(len(rows) + 1) * size
                            ),
                        }
                    )

    return (
        select_id_and_text(docs)
        .withColumn("variant", xxhash64("text"))
        .mapInArrow(generate_windows, _WINDOWS_SCHEMA)
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> _WindowSelector:
    """Build a Bloom filter of window keys in at most ``MAX_BLOOM_FILTER_WORDS`` words. False positives are possible."""
    n_words = min(MAX_BLOOM_FILTER_WORDS, 4 << n_windows.bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    word_index = col("key").bitwiseAND(n_words - 1).alias("word")
    nonzero_words = (
        windows.groupBy(word_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def might_contain(
        _size: int, keys: np.ndarray, _n_tokens: np.ndarray
    ) -> np.ndarray:
        keys = keys.view(np.int64)
        masks = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in _PROBE_SHIFTS]
        )
        return bitset.take(keys & (n_words - 1)) & masks == masks

    return might_contain


def _row_key(text_hash: Column) -> Column:
    """Build a join key from the id and text hash, to distinguish rows with duplicate or null ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("variant")
    ).alias("identity")


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
