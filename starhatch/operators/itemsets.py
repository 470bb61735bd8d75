"""Frequent itemset mining with exact support counts.

Itemsets are grown from projected baskets (Pei et al., "PrefixSpan", 2001). A *branch* consists of a ``prefix`` of
items, a ``tail`` of items that may extend it, and a ``weight`` counting the owners that share both. Before each step,
items that cannot be frequent are pruned from the tails and identical branches are merged. Baskets are sorted by
ascending item support, so the most frequent items have short tails that merge into a few rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from starhatch.operators.frames import union_by_name
from starhatch.operators.joins import Lookup, lookup_join
from starhatch.operators.ranking import top_n_per_group
from starhatch.scratch import materialize

ANCHORS_PER_TILE = 64
LARGE_BASKET_THRESHOLD = 500


def materialize_holdings(pairs_df: DataFrame) -> DataFrame:
    """Materialize already distinct pairs as (``owner``, ``item``) rows, which this module reads multiple times."""
    return materialize(pairs_df.toDF("owner", "item"))


def count_item_holders(holdings: DataFrame, min_count: int = 1) -> DataFrame:
    """Return the support count (``holders``) of each ``item`` that has at least ``min_count`` owners."""
    counts_df = holdings.groupBy("item").agg(count("*").alias("holders"))
    return counts_df.filter(col("holders") >= min_count).select("holders", "item")


def baskets_by_rarity(holdings: DataFrame, items: DataFrame) -> DataFrame:
    """Collect each owner's ``items`` in ascending support order, as structs of their ``count_item_holders`` rows."""
    joined_df = lookup_join(holdings, items, ["item"]).repartition("owner")
    return joined_df.groupBy("owner").agg(
        sort_array(collect_list(struct(*items.columns))).alias("items")
    )


def _explode_anchors(branches_df: DataFrame) -> DataFrame:
    """Explode each tail into one row per ``anchor`` item, with the items after it as the new tail.

    Long tails are first split into tiles spread across tasks, so a very large basket does not cause a straggler.
    """
    tail_size = F.size("tail")
    tiles_df = branches_df.filter(tail_size > 1).withColumn(
        "start", explode(sequence(lit(1), tail_size, lit(ANCHORS_PER_TILE)))
    )
    tiles_df = tiles_df.groupBy(
        "prefix", F.slice("tail", "start", tail_size).alias("tail")
    ).agg(F.sum("weight").alias("weight"))
    anchors_df = tiles_df.select(
        "*", posexplode(F.slice("tail", 1, ANCHORS_PER_TILE)).alias("index", "anchor")
    )
    return anchors_df.select(
        "prefix",
        "anchor",
        F.slice("tail", col("index") + 2, tail_size).alias("tail"),
        "weight",
    )


def _root_branches(baskets_df: DataFrame, tail_col: str) -> DataFrame:
    """Convert each basket to a branch with an empty prefix."""
    prefix = array().cast("array<bigint>").alias("prefix")
    return baskets_df.select(
        prefix, col(tail_col).alias("tail"), lit(1).alias("weight")
    )


def _expanded_pairs(holdings: DataFrame, items: DataFrame) -> DataFrame:
    """Count all item pairs within baskets. Pairs are aggregated map-side, so only partial sums are shuffled."""
    branches_df = _explode_anchors(
        _root_branches(baskets_by_rarity(holdings, items), "items")
    )
    other_cols = [f"other_{column}" for column in items.columns]
    pairs_df = branches_df.select(
        "anchor.*", inline("tail").alias(*other_cols), "weight"
    )
    return pairs_df.groupBy(*items.columns, *other_cols).agg(
        F.sum("weight").alias("together")
    )


def _count_pairs_with_pruning(
    holdings: DataFrame, items: DataFrame, large_baskets: Lookup, min_count: int
) -> DataFrame:
    """Return exact counts for a superset of the frequent pairs.

    Each item is pruned from the top ``min_count - 1`` large baskets, by size, that contain it. The smallest basket
    containing a frequent pair keeps both items, so the pair is still generated as a candidate. Its occurrences in
    the pruned baskets are then added back.
    """
    large_holdings_df = materialize(large_baskets.join(holdings))
    excluded_df = materialize(
        top_n_per_group(
            large_holdings_df,
            [desc("count"), col("owner")],
            min_count - 1,
            within=["item"],
        )
    )
    pairs_df = materialize(
        _expanded_pairs(
            holdings.join(excluded_df, ["owner", "item"], "left_anti"), items
        )
    )
    pair_cols = pairs_df.columns[:-1]
    excluded_owners_df = excluded_df.groupBy("item").agg(
        collect_list("owner").alias("spared")
    )
    for side in ("", "other_"):
        pairs_df = lookup_join(
            pairs_df,
            excluded_owners_df.toDF(f"{side}item", f"{side}spared"),
            [f"{side}item"],
            "left",
        )
        pairs_df = materialize(
            pairs_df.withColumn(f"{side}spared", coalesce(f"{side}spared", array()))
        )

    def recover_occurrences(side: str, other_side: str) -> DataFrame:
        candidates_df = pairs_df.select(
            *pair_cols,
            explode(array_except(f"{other_side}spared", f"{side}spared")).alias(
                "owner"
            ),
        )
        owner_items_df = large_holdings_df.select(
            "owner", col("item").alias(f"{side}item")
        )
        return candidates_df.join(
            owner_items_df, owner_items_df.columns, "left_semi"
        ).withColumn("together", lit(1))

    adjusted_count = col("together") + F.size(array_intersect("spared", "other_spared"))
    counts_df = union_by_name(
        [
            pairs_df.withColumn("together", adjusted_count),
            recover_occurrences("", "other_"),
            recover_occurrences("other_", ""),
        ]
    )
    return counts_df.groupBy(*pair_cols).agg(F.sum("together").alias("together"))


def frequent_pairs(
    holdings: DataFrame, min_count: int, giant_basket: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Find the item pairs shared by at least ``min_count`` owners.

    Returns ``rarer`` and ``commoner`` as (holders, item) structs, with their co-occurrence count in ``together``.

    Only frequent items are paired. A basket with at least ``giant_basket`` items is expanded only over the items
    that also appear in ``min_count - 1`` larger baskets, regardless of how many large baskets there are.
    """
    items = count_item_holders(holdings, min_count)
    large_baskets = Lookup.of(
        holdings.groupBy("owner").count().filter(col("count") >= giant_basket),
        ["owner"],
    )
    if large_baskets.table.isEmpty():
        pairs_df = _expanded_pairs(holdings, items)
    else:
        pairs_df = _count_pairs_with_pruning(holdings, items, large_baskets, min_count)
    return pairs_df.filter(col("together") >= min_count).select(
        struct("holders", "item").alias("rarer"),
        struct(
            col("other_holders").alias("holders"), col("other_item").alias("item")
        ).alias("commoner"),
        "together",
    )


def frequent_sets(baskets_df: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` ``items`` with a support count (``owners``) of at least ``min_count``.

    FP-growth has no itemset size limit, so it would enumerate every subset of a frequently repeated basket.
    """
    branches_df = materialize(_root_branches(baskets_df, "items.item"))
    itemset_dfs = []
    for size in range(2, max_size + 1):
        branches_df = _explode_anchors(branches_df).withColumn(
            "prefix", array_append("prefix", col("anchor"))
        )
        counts = branches_df.select(
            "prefix", explode("tail").alias("item"), "weight"
        ).groupBy("prefix", "item")
        counts = materialize(
            counts.agg(F.sum("weight").alias("owners")).filter(
                col("owners") >= min_count
            )
        )
        itemset_dfs.append(
            counts.select(
                sort_array(array_append("prefix", col("item"))).alias("items"), "owners"
            )
        )
        if size < max_size:
            extensions_df = counts.groupBy("prefix").agg(
                collect_list("item").alias("followers")
            )
            branches_df = lookup_join(
                branches_df, extensions_df.filter(F.size("followers") > 1), ["prefix"]
            )
            branches_df = branches_df.select(
                "prefix", array_intersect("tail", "followers").alias("tail"), "weight"
            )
    return union_by_name(itemset_dfs)
