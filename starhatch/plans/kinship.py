"""Creature similarity jobs: identical and similar movesets, nearest neighbours by stats, and connected components."""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    size,
    when,
)

from starhatch.functions.basics import fingerprint
from starhatch.operators.graph import connected_components
from starhatch.operators.itemsets import materialize_holdings
from starhatch.operators.joins import lookup_join
from starhatch.operators.neighbours import (
    BLOCK_POINTS,
    NUM_CURVES,
    estimate_recall,
    nearest_neighbours,
)
from starhatch.operators.similarity import find_similar_pairs
from starhatch.scratch import materialize
from starhatch.sources.star import (
    get_distinct_attributes,
    build_complete_stat_vectors,
    get_creature_moves,
    profiles,
    read_fact,
    read_stat_ids,
)

logger = logging.getLogger(__name__)


def identical_movesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creatures with identical movesets to detect variants and duplicate records.

    Returns one row per creature in a group of two or more, with the group's smallest id, size and species count.
    A moveset is identified by the SHA-256 digest of its sorted ids.
    """
    fact = read_fact(spark, data_dir)
    move_count = size("move_ids").cast("bigint")
    digest = fingerprint(col("move_ids").cast("string"))
    move_profiles = profiles(fact, "move_ids").filter(move_count > 0)
    movesets = materialize(
        move_profiles.select(
            "creature_id", move_count.alias("move_count"), digest.alias("digest")
        )
    )
    moveset_keys = movesets.columns[1:]
    groups = movesets.join(
        get_distinct_attributes(fact, "species_id"), "creature_id"
    ).groupBy(*moveset_keys)
    groups = groups.agg(
        F.min("creature_id").alias("group_id"),
        count_distinct("creature_id").alias("group_size"),
        count_distinct("species_id").alias("species_count"),
    )
    members = lookup_join(movesets, groups.filter(col("group_size") > 1), moveset_keys)
    return members.select(
        "creature_id", "group_id", "group_size", "move_count", "species_count"
    )


def similar_movesets(
    spark: SparkSession, data_dir: str, min_percent: int = 80
) -> DataFrame:
    """Find all pairs of creatures whose movesets have a Jaccard similarity of at least ``min_percent`` percent.

    The search is exact: it misses no pair, although it compares only creatures that share some of their rarest moves.
    """
    if not 0 < min_percent < 100:
        raise ValueError(
            "min_percent must lie between 0 and 100; identical_movesets finds the equal sets."
        )
    pairs = find_similar_pairs(
        materialize_holdings(get_creature_moves(read_fact(spark, data_dir))),
        Fraction(min_percent, 100),
    )
    return pairs.toDF("creature_a", "creature_b", "shared_moves", "similarity")


def nearest_stat_profiles(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = 5,
    block_points: int = BLOCK_POINTS,
    curves: int = NUM_CURVES,
    recall_probes: int = 0,
) -> DataFrame:
    """Find the nearest neighbours by stat vector for each creature that has all stats.

    The search is approximate, but each Euclidean ``distance`` is exact. ``position`` ranks a creature's neighbours.
    A creature is compared with ``block_points`` others in each of ``curves`` orderings; raising either improves recall.
    To tune them, set ``recall_probes``: that many creatures also get an exact search, and the recall is logged.
    """
    vectors = build_complete_stat_vectors(
        read_fact(spark, data_dir), read_stat_ids(spark, data_dir)
    )
    points = materialize(vectors.toDF("id", "vector"))
    nearest = nearest_neighbours(points, neighbours, block_points, curves)
    if recall_probes:
        nearest = materialize(nearest)
        logger.info(
            "Recall of the neighbours: %.3f",
            estimate_recall(points, nearest, neighbours, recall_probes),
        )
    return nearest.withColumnRenamed("id", "creature_id")


def _build_rare_move_edges(fact: DataFrame) -> DataFrame:
    """Build edges connecting the creatures that share a rare move, meaning one that at most three creatures have.

    The middle of three ids is recovered by XORing all three with the min and max, which avoids collecting ids per move.
    """
    min_id = F.min("creature_id")
    max_id = F.max("creature_id")
    middle_id = bit_xor("creature_id").bitwiseXOR(min_id).bitwiseXOR(max_id)
    other_ids = when(count("*") == 2, array(max_id)).when(
        count("*") == 3, array(middle_id, max_id)
    )
    moves = (
        get_creature_moves(fact)
        .groupBy("move_id")
        .agg(min_id.alias("first"), other_ids.alias("others"))
    )
    return moves.select("first", explode("others").alias("creature_id"))


def creature_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creatures into families: the connected components formed by shared species and shared rare moves.

    A move is rare if at most three creatures have it. Returns one row per creature, with its family's smallest id,
    size and species count. An isolated creature forms its own family.
    """
    fact = read_fact(spark, data_dir)
    memberships = materialize(get_distinct_attributes(fact, "species_id"))
    species_min_ids = (
        memberships.dropna()
        .groupBy("species_id")
        .agg(F.min("creature_id").alias("first"))
    )
    species_edges = lookup_join(memberships, species_min_ids, ["species_id"]).select(
        "first", "creature_id"
    )
    components = connected_components(
        species_edges.unionByName(_build_rare_move_edges(fact))
    )

    members = memberships.join(
        components.withColumnRenamed("node", "creature_id"), "creature_id", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "creature_id"))
    )
    families = members.groupBy("component").agg(
        F.min("creature_id").alias("family_id"),
        count_distinct("creature_id").alias("family_size"),
        count_distinct("species_id").alias("family_species"),
    )
    creatures = members.select("creature_id", "component").distinct()
    return lookup_join(creatures, families, ["component"], costly=True).drop(
        "component"
    )
