"""An exact Jaccard similarity self-join that avoids an all-pairs comparison.

It uses prefix filtering (Chaudhuri et al., 2006): with items ordered rarest first, two similar sets share
one item within a short prefix, two within a prefix one item longer, and so on (Wang et al., "Can we beat
the prefix filtering?", 2012). Sets are bucketed by these prefix items. An oversized bucket is split by the
next shared item, and buckets that remain oversized are compared in tiles using a salted join.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from starhatch.operators.frames import union_by_name
from starhatch.operators.itemsets import baskets_by_rarity, count_item_holders
from starhatch.operators.joins import Lookup
from starhatch.scratch import materialize

CROWDED_BUCKET = 64
AFFORDABLE_PAIRS_PER_ENTRY = 32
TILE = 256


def find_similar_pairs(holdings: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs ``owner_a`` < ``owner_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    Expects the output of ``materialize_holdings`` and a threshold below 1. Identical sets are deduplicated
    before comparison and expanded back to their owners in the result.
    """
    comparable = holdings.join(
        broadcast(_find_size_outliers(holdings, threshold)), "owner", "left_anti"
    )
    baskets = baskets_by_rarity(comparable, count_item_holders(holdings))
    set_key = unhex(sha2(col("items.item").cast("string"), 256))
    owners = materialize(baskets.withColumn("set_key", set_key))
    num_tiles = ceil(count("*") / TILE).alias("tiles")
    sets = owners.groupBy("set_key", "items").agg(
        F.min("owner").alias("set_id"), num_tiles
    )
    sets = Lookup.of(sets, ["set_key"])

    size = F.size("items").cast("bigint")
    set_ref = struct("set_id", "tiles")
    self_pairs = sets.table.select(
        set_ref.alias("a"),
        set_ref.alias("b"),
        size.alias("shared"),
        size.alias("either"),
    )
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(sets.table, threshold), sets.table, threshold
    )
    return _expand_to_owner_pairs(
        similar_pairs.unionByName(self_pairs), sets.join(owners.drop("items"))
    )


def _find_size_outliers(holdings: DataFrame, threshold: Fraction) -> DataFrame:
    """Find owners whose set size rules out any match, so that their possibly huge sets need not be collected.

    Outlier sizes differ by at least a constant factor, so there are fewer than 200 at an 80% threshold. The
    window processes one row per distinct size, which is at most sqrt(2N) rows for N holdings.
    """
    owners = holdings.groupBy("owner").agg(count("*").alias("size"))
    sizes = owners.groupBy("size").agg(
        count("*").alias("owners"), F.min("owner").alias("owner")
    )
    size = col("size")
    size_window = Window.orderBy("size")
    smaller = lag(size).over(size_window)
    larger = lead(size).over(size_window)
    has_similar_size = _meets_threshold(
        smaller, smaller, size, threshold
    ) | _meets_threshold(size, size, larger, threshold)
    return (
        sizes.withColumn(
            "alone", (col("owners") == 1) & ~has_similar_size.eqNullSafe(True)
        )
        .filter("alone")
        .select("owner")
    )


def _meets_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check whether an overlap meets the Jaccard threshold, using integer arithmetic to keep the boundary exact."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _split_buckets(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to one bucket per item that could be its next shared item with a similar set.

    ``used`` is the number of prefix items consumed, and ``reach`` is the resulting upper bound on the overlap.
    """
    size = F.size("items").cast("bigint")
    max_skips = col("reach") - ceil(size * threshold.numerator / threshold.denominator)
    prefix_items = F.slice("items", col("used") + 1, (max_skips + 1).cast("int"))
    exploded = entries.select(
        "*", posexplode(prefix_items).alias("skipped", "choice")
    ).filter(col("choice.holders") > 1)
    return exploded.select(
        "set_id",
        size.alias("size"),
        xxhash64("bucket", "choice.item").alias("bucket"),
        (col("used") + col("skipped") + 1).alias("used"),
        (col("reach") - col("skipped")).alias("reach"),
    )


def _measure_buckets(entries: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the entries with their bucket size (``members``), the entry count and the candidate pair count."""
    bucket_size = col("members")
    buckets = Lookup.of(
        entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(bucket_size > 1),
        ["bucket"],
    )
    num_entries, num_pairs = buckets.table.agg(
        F.sum(bucket_size), F.sum((bucket_size - 1) / 2 * bucket_size)
    ).first()
    return buckets.join(entries), num_entries or 0, num_pairs or 0


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate the set pairs ``id_a`` < ``id_b`` that share a bucket and could still meet the threshold."""
    # Two distinct sets that meet the threshold share at least this many items.
    max_depth = math.ceil(threshold / (1 - threshold))
    initial_cols = {
        "bucket": lit(0),
        "used": lit(0),
        "reach": F.size("items").cast("bigint"),
    }
    entries, num_entries, num_pairs = _measure_buckets(
        _split_buckets(sets.withColumns(initial_cols), threshold)
    )
    pair_budget = num_entries * AFFORDABLE_PAIRS_PER_ENTRY
    finalized = []
    is_oversized = col("members") > CROWDED_BUCKET
    while num_pairs > pair_budget and len(finalized) + 1 < max_depth:
        refined = materialize(
            _split_buckets(entries.filter(is_oversized).join(sets, "set_id"), threshold)
        )
        refined, _, num_refined_pairs = _measure_buckets(refined)
        if num_refined_pairs >= num_pairs:
            break
        finalized.append(entries.filter(~is_oversized))
        entries, num_pairs = refined, num_refined_pairs

    entries = union_by_name([*finalized, entries])
    num_tiles = ceil(col("members") / TILE)
    entry = struct("set_id", "size", "reach")
    salted = entries.select(
        "bucket", pmod(xxhash64("set_id"), num_tiles).alias("tile"), entry.alias("a")
    )
    replicated = entries.select(
        "bucket",
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
        entry.alias("b"),
    )
    can_match = _meets_threshold(
        least("a.reach", "b.reach"), col("a.size"), col("b.size"), threshold
    )
    candidates = salted.join(replicated, ["bucket", "tile"]).filter(
        (col("a.set_id") < col("b.set_id")) & can_match
    )
    return candidates.select(
        col("a.set_id").alias("id_a"), col("b.set_id").alias("id_b")
    ).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidates that meet the threshold, with their intersection (``shared``) and union (``either``) sizes."""
    for side in ("a", "b"):
        side_df = sets.select("set_id", struct("set_id", "tiles"), "items.item")
        candidates = candidates.join(
            side_df.toDF(f"id_{side}", side, f"items_{side}"), f"id_{side}"
        )
    overlap = F.size(array_intersect("items_a", "items_b")).cast("bigint")
    size_a = F.size("items_a")
    size_b = F.size("items_b")
    return candidates.filter(
        _meets_threshold(overlap, size_a, size_b, threshold)
    ).select(
        "a", "b", overlap.alias("shared"), (size_a + size_b - overlap).alias("either")
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, using tiles to spread a large group's output across many tasks."""
    tile = pmod(xxhash64("owner"), col("tiles")).alias("tile")
    owner_tiles = owners.groupBy("set_id", tile).agg(
        collect_list("owner").alias("owners")
    )
    for side in ("a", "b"):
        tile_ids = explode(sequence(lit(0), col(f"{side}.tiles") - 1)).alias("tile")
        set_pairs = set_pairs.select("*", f"{side}.set_id", tile_ids).join(
            owner_tiles, ["set_id", "tile"]
        )
        set_pairs = set_pairs.drop("set_id", "tile").withColumnRenamed(
            "owners", f"owners_{side}"
        )
    owner_pairs = set_pairs.withColumn("one", explode("owners_a")).withColumn(
        "other", explode("owners_b")
    )
    return owner_pairs.filter(
        (col("a") != col("b")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("owner_a"),
        greatest("one", "other").alias("owner_b"),
        "shared",
        (col("shared") / col("either")).alias("similarity"),
    )
