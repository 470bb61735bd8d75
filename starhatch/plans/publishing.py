"""Publish the four marts from the stored star schema, in whichever layout the last load or merge wrote."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starhatch.operators.frames import union_by_name
from starhatch.operators.joins import lookup_join
from starhatch.plans import marts
from starhatch.plans.dimensions import merge_dimensions
from starhatch.plans.facts import bridges, merge_staged_creatures
from starhatch.schemas import (
    BRIDGES,
    DIMENSIONS,
    STREAMING_FACT_SCHEMA,
    STAR_TABLE_SCHEMAS,
)
from starhatch.session import together
from starhatch.sinks.lake import Lake
from starhatch.sources.tables import read_table

MART_DIMENSIONS = ("creature", "generation", "type", "move")


class StarSchema(NamedTuple):
    """The storage layer: the dimension tables and six bridge tables, keyed by name."""

    dimensions: Mapping[str, DataFrame]
    bridges: Mapping[str, DataFrame]

    def holdings(self, name: str) -> DataFrame:
        """Return a creature bridge plus a null-padded row for each missing creature, as in the wide fact table."""
        bridge = self.bridges[name]
        creatures = self.bridges["species"].select("creature_id")
        return union_by_name(
            [
                bridge,
                creatures.join(
                    bridge.select("creature_id").distinct(), "creature_id", "left_anti"
                ),
            ]
        )

    def type_history(self) -> DataFrame:
        """Return each creature's generation, type and past type combinations, which show when each type applied."""
        history = lookup_join(
            self.bridges["species"], self.bridges["generation"], ["species_id"], "left"
        )
        for name in ("type", "past_type"):
            history = history.join(self.bridges[name], "creature_id", "left")
        return history


class WideStarSchema(NamedTuple):
    """A star schema that stores all relationships in one wide fact table."""

    dimensions: Mapping[str, DataFrame]
    fact: DataFrame

    def holdings(self, name: str) -> DataFrame:
        return self.fact.select(*BRIDGES[name])

    def type_history(self) -> DataFrame:
        return self.fact


class StreamingStarSchema:
    """A star schema maintained by a stream, with keyed tables for dimensions, creature facts and species links."""

    def __init__(self, lake: Lake) -> None:
        self.dimensions = {
            name: lake.keyed_table(
                f"live/dim_{name}", STAR_TABLE_SCHEMAS[f"dim_{name}"], [f"{name}_id"]
            )
            for name in DIMENSIONS
        }
        self.facts = lake.keyed_table(
            "live/facts", STREAMING_FACT_SCHEMA, ["creature_id"]
        )
        self.links = lake.keyed_table(
            "live/bridge_generation",
            STAR_TABLE_SCHEMAS["bridge_generation"],
            BRIDGES["generation"],
        )

    def read(self) -> StarSchema:
        dimensions = {name: table.read() for name, table in self.dimensions.items()}
        return StarSchema(dimensions, bridges(self.facts.read(), self.links.read()))


def read_latest_star(lake: Lake, data_dir: str) -> StarSchema | WideStarSchema:
    """Read the most recently written star schema layout, falling back to the input for tables not in the lake."""

    def read_star_table(name: str) -> DataFrame:
        table = lake.star_table(name)
        return (
            table.read() if table.writes() else read_table(lake.spark, data_dir, name)
        )

    streaming_star = StreamingStarSchema(lake)
    wide_written_at = lake.star_table("fact_table").written_at()
    bridges_written_at = min(
        lake.star_table(f"bridge_{name}").written_at() for name in BRIDGES
    )
    if streaming_star.facts.changes.written_at() > max(
        wide_written_at, bridges_written_at
    ):
        return streaming_star.read()
    dimensions = {name: read_star_table(f"dim_{name}") for name in MART_DIMENSIONS}
    if bridges_written_at > wide_written_at:
        return StarSchema(
            dimensions, {name: read_star_table(f"bridge_{name}") for name in BRIDGES}
        )
    return WideStarSchema(dimensions, read_star_table("fact_table"))


def publish_marts_from_star(
    star: StarSchema | WideStarSchema, lake: Lake, tag: str = ""
) -> dict[str, DataFrame]:
    """Publish the four marts and return them as stored, plus the per-id ``type_counts`` that feed the type mart."""
    publish = partial(lake.publish, tag=tag)
    dimensions = star.dimensions

    def publish_types() -> tuple[DataFrame, DataFrame]:
        counts = marts.count_creatures_by_dimension(
            star.holdings("type"), dimensions["type"]
        )
        counts = lake.table("storage/type_counts").replace(counts, tag)
        return counts, publish("type_popularity", marts.build_type_mart(counts))

    def publish_moves() -> DataFrame:
        counts = marts.count_creatures_by_dimension(
            star.holdings("move"), dimensions["move"]
        )
        return publish("move_popularity", marts.move_mart(counts))

    def publish_ratings() -> DataFrame:
        return publish(
            "creature_rating",
            marts.build_rating_mart(star.holdings("stat"), dimensions["creature"]),
        )

    def publish_matrix() -> DataFrame:
        generations = dimensions["generation"]
        counts = marts.count_by_type_and_generation(
            star.type_history(), dimensions["type"], generations
        )
        return publish(
            "type_generation_matrix",
            marts.build_matrix_mart(
                counts, marts.collect_generation_names(generations)
            ),
        )

    type_results, *other_marts = together(
        lake.spark, publish_types, publish_moves, publish_ratings, publish_matrix
    )
    return dict(
        zip(
            ("type_counts", "type", "move", "rating", "matrix"),
            (*type_results, *other_marts),
        )
    )


def publish_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the four marts from the lake's star schema. Run after any load or merge, with the same ``out_dir``.

    Tables missing from the lake are read from the input. Returns the union of the published marts, labelled by
    ``mart``: type, move, rating or matrix (unpivoted to one row per cell). ``value`` is the count or the rating.
    """
    lake = Lake(spark, out_dir)
    published = publish_marts_from_star(read_latest_star(lake, data_dir), lake)
    diff_columns = ("next_diff", "prev_diff")
    mart_dfs = {
        "type": published["type"].toDF("name", "value", *diff_columns),
        "move": published["move"].toDF("id", "name", "value", *diff_columns),
        "rating": published["rating"].toDF("id", "name", "value"),
        "matrix": marts.matrix_cells(published["matrix"]).toDF(
            "name", "generation_name", "position", "value"
        ),
    }
    combined = union_by_name(
        df.withColumn("mart", lit(mart)) for mart, df in mart_dfs.items()
    )
    return combined.select(
        "mart", "id", "name", "generation_name", "position", "value", *diff_columns
    )


def publish_marts_after_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the staged documents into the dimension and fact tables, then publish the marts.

    Creatures without a staged record keep their existing rows. Returns the output of ``publish_marts``.
    """
    lake = Lake(spark, out_dir)
    # Run sequentially: the fact merge lowers the session's file split size, which the dimension merge does not need.
    merge_dimensions(spark, data_dir, lake.root)
    merge_staged_creatures(lake, data_dir)
    return publish_marts(spark, data_dir, lake.root)
