"""Narrow views over the star schema.

The wide fact table holds the Cartesian product of each creature's attributes. Each view first collapses that
fan-out by aggregating over only the columns it needs, so only a small fraction of the rows is shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    forall,
    lit,
    sort_array,
    struct,
    when,
)

from starhatch.operators.frames import union_by_name
from starhatch.operators.pivot import collect_pivot_columns
from starhatch.sources.tables import read_table


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_table")


def deduplicate_dimension(dimension: DataFrame) -> DataFrame:
    """Deduplicate a dimension to one row per non-null ID, keeping the minimum non-null name."""
    key_col, name_col = dimension.columns[:2]
    return (
        dimension.filter(col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.min(name_col).alias(name_col))
    )


def read_names(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    """Read an input dimension and apply ``deduplicate_dimension``."""
    return deduplicate_dimension(read_table(spark, data_dir, f"dim_{dimension}"))


def read_dimension_rows(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str]
) -> DataFrame:
    """Union the raw rows of the given dimensions as ``id``, ``name`` and ``dimension``."""
    return union_by_name(
        read_table(spark, data_dir, f"dim_{dimension}")
        .toDF("id", "name")
        .withColumn("dimension", lit(dimension))
        for dimension in dimensions
    )


def filter_creature_rows(fact: DataFrame) -> DataFrame:
    """Filter out the placeholder fact rows for species that have no creatures."""
    return fact.filter(col("creature_id").isNotNull())


def get_distinct_attributes(fact: DataFrame, *columns: str) -> DataFrame:
    """Return each creature's distinct values in the given columns, including nulls."""
    return filter_creature_rows(fact).select("creature_id", *columns).distinct()


def compute_ratings(fact: DataFrame) -> DataFrame:
    """Compute ``rating`` per ``creature_id``, including null, as the sum over its distinct (stat, value) pairs."""
    distinct_stats = fact.select("creature_id", "stat_id", "stat_value").distinct()
    return distinct_stats.groupBy("creature_id").agg(
        F.sum("stat_value").alias("rating")
    )


def get_rated_creatures(fact: DataFrame) -> DataFrame:
    """Apply ``compute_ratings`` to the creatures that have at least one stat value."""
    return compute_ratings(
        filter_creature_rows(fact).filter(col("stat_value").isNotNull())
    )


def get_creature_moves(fact: DataFrame) -> DataFrame:
    """Return the distinct (``creature_id``, ``move_id``) pairs where both are non-null."""
    return get_distinct_attributes(fact.filter(col("move_id").isNotNull()), "move_id")


def get_max_stat_values(fact: DataFrame) -> DataFrame:
    """Return each creature's maximum ``value`` per ``stat_id``. Either may be null, so no creature is dropped."""
    return (
        filter_creature_rows(fact)
        .groupBy("creature_id", "stat_id")
        .agg(F.max("stat_value").alias("value"))
    )


class _SetAttribute(NamedTuple):
    """A set-valued creature attribute. Attributes sharing a ``scan`` have little fan-out and are read in one pass."""

    scan: str
    columns: dict[str, str]


_SET_ATTRIBUTES = {
    "move_ids": _SetAttribute("moves", {"id": "move_id"}),
    "stats": _SetAttribute("stats", {"stat_id": "stat_id", "stat_value": "stat_value"}),
    "species_ids": _SetAttribute("kinds", {"id": "species_id"}),
    "generation_ids": _SetAttribute("kinds", {"id": "generation_id"}),
    "type_ids": _SetAttribute("kinds", {"id": "type_id"}),
    "past_types": _SetAttribute(
        "kinds",
        {"type_id": "past_type_id", "generation_id": "past_types_generation_id"},
    ),
}


def profiles(fact: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per creature with the given attributes as sorted, distinct arrays, for set-valued results.

    ID arrays exclude nulls. Pair arrays (stats, past_types) include every pair that occurs. Array sizes match
    the creature's source record, regardless of how many fact rows the creature has.
    """
    scans: dict[str, dict[str, _SetAttribute]] = {}
    for name in attributes:
        scans.setdefault(_SET_ATTRIBUTES[name].scan, {})[name] = _SET_ATTRIBUTES[name]
    # The elements are already distinct, so partial aggregation before the shuffle would only add work.
    elements = union_by_name(
        _select_attribute_elements(fact, group) for group in scans.values()
    ).repartition("creature_id")
    # With collect_set, Catalyst would eliminate the cheap upstream distinct and sort every fact row instead.
    agg_exprs = [
        sort_array(array_distinct(collect_list(name))).alias(name)
        for name in attributes
    ]
    return elements.groupBy("creature_id").agg(*agg_exprs)


def _select_attribute_elements(
    fact: DataFrame, attributes: dict[str, _SetAttribute]
) -> DataFrame:
    required_cols = dict.fromkeys(
        column
        for attribute in attributes.values()
        for column in attribute.columns.values()
    )
    elements = []
    for name, attribute in attributes.items():
        fields = [
            col(column).alias(field) for field, column in attribute.columns.items()
        ]
        elements.append((struct(*fields) if len(fields) > 1 else fields[0]).alias(name))
    return get_distinct_attributes(fact, *required_cols).select(
        "creature_id", *elements
    )


def read_stat_ids(spark: SparkSession, data_dir: str) -> list[int]:
    """Return the stat dimension's IDs in ascending order, which defines the positions in a stat vector."""
    return sorted(
        row.stat_id
        for row in collect_pivot_columns(
            read_names(spark, data_dir, "stat").select("stat_id")
        )
    )


def stat_array(stat_ids: Sequence[int]) -> Column:
    """Aggregate a creature's ``get_max_stat_values`` rows into an array with one value per stat, null if missing."""
    values = [
        F.max(when(col("stat_id") == stat_id, col("value"))) for stat_id in stat_ids
    ]
    return array(*values).cast("array<bigint>")


def build_complete_stat_vectors(fact: DataFrame, stat_ids: Sequence[int]) -> DataFrame:
    """Build a stat ``vector`` for each creature that has a value for all the given stats."""
    values = filter_creature_rows(fact).withColumnRenamed("stat_value", "value")
    vectors = values.groupBy("creature_id").agg(
        stat_array(stat_ids).cast("array<double>").alias("vector")
    )
    return vectors.filter(forall("vector", lambda value: value.isNotNull()))
