"""Move analytics: popularity, co-occurrence, frequent itemsets and centrality."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_distinct,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    struct,
)

from starhatch.operators.frames import union_by_name
from starhatch.operators.graph import item_page_rank
from starhatch.operators.itemsets import (
    baskets_by_rarity,
    frequent_pairs,
    frequent_sets,
    count_item_holders,
    materialize_holdings,
)
from starhatch.operators.joins import Lookup, lookup_join
from starhatch.operators.ranking import top_n_per_group, with_rank_gaps
from starhatch.scratch import materialize
from starhatch.sources.star import (
    filter_creature_rows,
    get_creature_moves,
    profiles,
    read_fact,
    read_names,
)

# 2^14 registers give a standard error of about 0.8%; the sketch of a rare move stays a short exact list.
SKETCH_BITS = 14


def top_moves_per_type(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """List each type's ``size`` most common moves, with ties broken by the smaller id.

    ``share`` is the fraction of the type's creatures that have the move. ``lift`` divides that by the move's share
    of all creatures, so a value well above 1 indicates a move that is typical of the type.
    """
    fact = read_fact(spark, data_dir)
    type_lookup = Lookup.of(profiles(fact, "type_ids"), ["creature_id"])
    # As in a cube, a null id means "all", so one aggregation gives the (type, move) counts and all their totals.
    cube_rows = union_by_name(
        [type_lookup.join(get_creature_moves(fact), costly=True), type_lookup.table]
    )
    cube_rows = cube_rows.withColumn("type_id", explode(array_append("type_ids", None)))
    counts = materialize(
        cube_rows.groupBy("type_id", "move_id").agg(
            F.count("*").alias("creature_count")
        )
    )

    count = col("creature_count")
    is_all_types = col("type_id").isNull()
    is_all_moves = col("move_id").isNull()
    total_creatures = counts.filter(is_all_types & is_all_moves).select(count).scalar()
    type_totals = counts.filter(is_all_moves).select("type_id", count.alias("of_type"))
    move_shares = counts.filter(is_all_types).select(
        "move_id", (count / total_creatures).alias("overall_share")
    )
    top_moves = top_n_per_group(
        counts.dropna(), [count.desc(), col("move_id")], size, within=["type_id"]
    )
    top_moves = top_moves.join(type_totals, "type_id").join(move_shares, "move_id")
    share = count / col("of_type")
    return top_moves.join(
        read_names(spark, data_dir, "move"), "move_id", "left"
    ).select(
        "type_id",
        "position",
        "move_id",
        "move_name",
        count,
        share.alias("share"),
        (share / col("overall_share")).alias("lift"),
    )


def move_spread_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each move's first generation, and its new creature count, cumulative count and rank per generation.

    A creature counts as new in its earliest generation. A move has rows only for generations that add creatures to it.
    """
    fact = read_fact(spark, data_dir)
    first_generations = (
        fact.groupBy("creature_id")
        .agg(F.min("generation_id").alias("generation_id"))
        .dropna()
    )
    creature_moves = lookup_join(
        get_creature_moves(fact), first_generations, ["creature_id"], costly=True
    )
    counts = creature_moves.groupBy("move_id", "generation_id").agg(
        F.count("*").alias("new_holders")
    )
    # Each window partition has only one row per generation.
    cumulative_window = Window.partitionBy("move_id").orderBy("generation_id")
    return with_rank_gaps(counts, "new_holders", within=["generation_id"]).select(
        *counts.columns,
        F.sum("new_holders").over(cumulative_window).alias("total_holders"),
        F.min("generation_id").over(cumulative_window).alias("debut_generation_id"),
        col("rank").alias("generation_rank"),
    )


def move_cooccurrence(
    spark: SparkSession, data_dir: str, min_support_count: int = 5
) -> DataFrame:
    """Find the pairs of moves that co-occur in at least ``min_support_count`` creatures, with exact counts.

    ``jaccard`` is the fraction of creatures with either move that have both. ``lift`` is the ratio of the observed
    co-occurrence count to the count expected if the moves were independent.
    """
    creature_moves = materialize_holdings(
        get_creature_moves(read_fact(spark, data_dir))
    )
    total_creatures = creature_moves.agg(count_distinct("owner")).scalar()
    pairs = frequent_pairs(creature_moves, min_support_count)
    pair_items = [
        struct(f"{side}.item", f"{side}.holders") for side in ("rarer", "commoner")
    ]
    a = least(*pair_items)
    b = greatest(*pair_items)
    pair_count = col("together")
    return pairs.select(
        a["item"].alias("move_a"),
        b["item"].alias("move_b"),
        pair_count,
        a["holders"].alias("count_a"),
        b["holders"].alias("count_b"),
        (pair_count / (a["holders"] + b["holders"] - pair_count)).alias("jaccard"),
        (
            pair_count.cast("double")
            * total_creatures
            / (a["holders"].cast("double") * b["holders"])
        ).alias("lift"),
    )


def frequent_move_sets(
    spark: SparkSession,
    data_dir: str,
    min_creatures: int = 10,
    min_percent: int = 2,
    max_size: int = 4,
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` moves whose support meets both ``min_creatures`` and ``min_percent``.

    Counts are exact, and subsets of larger itemsets are included. ``support`` is relative to the creatures
    that have at least one move.
    """
    creature_moves = materialize_holdings(
        get_creature_moves(read_fact(spark, data_dir))
    )
    total_creatures = creature_moves.select("owner").distinct().count()
    min_support_count = max(
        min_creatures, math.ceil(Fraction(total_creatures * min_percent, 100))
    )
    baskets = baskets_by_rarity(
        creature_moves, count_item_holders(creature_moves, min_support_count)
    )
    return frequent_sets(baskets, min_support_count, max_size).select(
        col("items").alias("move_ids"),
        F.size("items").alias("size"),
        col("owners").alias("creatures"),
        (col("owners") / total_creatures).alias("support"),
    )


def approx_move_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many creatures and species have each move, to within about 2%.

    Scans the wide fact table once and shuffles only two HyperLogLog sketches per move and task.
    """
    move_rows = filter_creature_rows(read_fact(spark, data_dir)).filter(
        col("move_id").isNotNull()
    )
    return move_rows.groupBy("move_id").agg(
        hll_sketch_estimate(hll_sketch_agg("creature_id", SKETCH_BITS)).alias(
            "approx_creatures"
        ),
        hll_sketch_estimate(hll_sketch_agg("species_id", SKETCH_BITS)).alias(
            "approx_species"
        ),
    )


def move_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank moves by PageRank on the bipartite graph of creatures and their moves.

    A creature's weight is split across its moves, so one with many moves contributes little to each. ``score`` is
    normalised so that the mean over all nodes is 1.
    """
    scores = item_page_rank(
        get_creature_moves(read_fact(spark, data_dir)), iterations, damping
    )
    return scores.toDF("move_id", "creature_count", "score")
