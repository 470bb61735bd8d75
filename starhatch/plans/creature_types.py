"""Analytical queries on creatures' current and past types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_min,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    posexplode,
    size,
    when,
)

from starhatch.functions.basics import sorted_distinct_ids
from starhatch.operators.ranking import with_rank_gaps
from starhatch.sources.star import profiles, read_fact, read_names


def type_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inclusive generation ranges in which each creature had each type.

    The first period starts in the creature's earliest generation. Each type change with a known generation closes a
    period, and the current types form a final, open-ended period with a null ``valid_to``. Periods are reported as
    recorded, even if they end before they start.
    """
    creatures = profiles(
        read_fact(spark, data_dir), "generation_ids", "type_ids", "past_types"
    )
    past_types = F.filter(
        "past_types", lambda past_type: past_type["type_id"].isNotNull()
    )
    creatures = creatures.withColumns(
        {
            "past_types": past_types,
            "ends": sorted_distinct_ids(past_types["generation_id"]),
        }
    )
    index, end = col("index"), col("valid_to")
    periods = creatures.select(
        "*", posexplode(array_append("ends", None)).alias("index", "valid_to")
    )

    def matches_period_end(past_type: Column) -> Column:
        return past_type["generation_id"] == end

    types = when(end.isNull(), col("type_ids")).otherwise(
        F.filter("past_types", matches_period_end)["type_id"]
    )
    start = coalesce(get("ends", index - 1) + 1, array_min("generation_ids"))
    return periods.select(
        "creature_id",
        (index + 1).alias("period_no"),
        explode(types).alias("type_id"),
        start.alias("valid_from"),
        end,
    )


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creatures by (lost type, gained type) pair.

    A creature with past types is counted once for each combination of a lost and a gained type. If it only lost or
    only gained types, the other side is null.
    """
    creatures = profiles(read_fact(spark, data_dir), "type_ids", "past_types")
    changed_df = creatures.withColumn(
        "past", sorted_distinct_ids(col("past_types.type_id"))
    ).filter(size("past") > 0)
    transitions = (
        changed_df.withColumn(
            "lost_type_id", explode_outer(array_except("past", "type_ids"))
        )
        .withColumn("gained_type_id", explode_outer(array_except("type_ids", "past")))
        .groupBy("lost_type_id", "gained_type_id")
        .agg(count("*").alias("creatures"))
        .dropna(how="all", subset=["lost_type_id", "gained_type_id"])
    )
    type_names = read_names(spark, data_dir, "type")
    for side in ("lost", "gained"):
        transitions = transitions.join(
            type_names.toDF(f"{side}_type_id", f"{side}_name"),
            f"{side}_type_id",
            "left",
        )
    return transitions.select(
        "lost_type_id", "gained_type_id", "lost_name", "gained_name", "creatures"
    )


def type_combination_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of current types by creature count, including the gaps to adjacent levels.

    Every creature has exactly one combination, which may be empty. ``level`` is 1 for the highest count.
    """
    creatures = profiles(read_fact(spark, data_dir), "type_ids")
    combinations = creatures.groupBy("type_ids").agg(count("*").alias("creature_count"))
    return with_rank_gaps(combinations, "creature_count").drop("rank")
