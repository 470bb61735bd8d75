"""Repair data quality issues found by the audits. Repaired tables are written to the lake; inputs are not modified."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from starhatch.operators.frames import union_by_name
from starhatch.plans.dimensions import write_dimensions
from starhatch.plans.facts import union_bridges, store_bridge
from starhatch.schemas import BRIDGES, DIMENSIONS, FOREIGN_KEYS
from starhatch.session import together
from starhatch.sinks.lake import Lake
from starhatch.sources.star import filter_creature_rows, read_dimension_rows, read_fact


def _get_referenced_ids(fact: DataFrame, dimension: str) -> DataFrame:
    columns = FOREIGN_KEYS[dimension]
    ids = fact.select(*columns).distinct().select(explode(array(*columns)).alias("id"))
    return ids.withColumn("dimension", lit(dimension))


def repair_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the six dimensions so that keys are unique and every foreign key in the fact table has a match.

    Rows with a null id are dropped. Duplicate ids are ``merged`` using their smallest non-null name, ids found only
    in the fact table are ``inferred`` with a null name until the real one arrives, and the rest are ``kept``.
    """
    fact = read_fact(spark, data_dir)
    dimension_rows = read_dimension_rows(spark, data_dir, DIMENSIONS).withColumn(
        "listed", lit(True)
    )
    all_ids = union_by_name(
        [
            dimension_rows,
            *(_get_referenced_ids(fact, dimension) for dimension in DIMENSIONS),
        ]
    )
    action = (
        when(count("listed") == 0, "inferred")
        .when(count("listed") > 1, "merged")
        .otherwise("kept")
    )
    grouped_ids = all_ids.filter(col("id").isNotNull()).groupBy("dimension", "id")
    repaired = grouped_ids.agg(F.min("name").alias("name"), action.alias("action"))
    return write_dimensions(Lake(spark, out_dir), repaired, DIMENSIONS)


def split_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize an existing wide fact table into the six bridges, which also repairs duplicate and partial loads.

    Returns the bridges with the same columns as ``load_star_bridges``. Every creature has a row in the species
    bridge, with a null member key if it has no species; the other bridges have no null owner or member keys.
    """
    lake = Lake(spark, out_dir)
    fact = read_fact(spark, data_dir)
    bridge_dfs = {
        name: fact.select(*columns).dropna(subset=columns[:2]).distinct()
        for name, columns in BRIDGES.items()
    }
    creature_species = (
        filter_creature_rows(fact)
        .groupBy("creature_id")
        .agg(F.max("species_id").alias("species_id"))
    )
    bridge_dfs["species"] = bridge_dfs["species"].unionByName(
        creature_species.filter(col("species_id").isNull())
    )
    stored = together(
        spark,
        *(partial(store_bridge, lake, name, df) for name, df in bridge_dfs.items())
    )
    return union_bridges(stored)
