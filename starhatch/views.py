"""Register input tables and job outputs as temporary views for SQL access from any session."""

from pyspark.sql import DataFrame, SparkSession

from starhatch.operators.frames import union_by_name
from starhatch.plans.facts import find_unmatched_links
from starhatch.plans.publishing import StreamingStarSchema
from starhatch.plans.staging import Staging
from starhatch.schemas import BRIDGES, FACT_COLUMNS, MARTS, STAR_TABLE_SCHEMAS
from starhatch.sinks.lake import Lake
from starhatch.sources.tables import list_input_tables, read_table


def create_input_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table in ``data_dir`` as a temporary view of the same name."""
    for name in list_input_tables(spark, data_dir):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def create_lake_views(spark: SparkSession, out_dir: str) -> None:
    """Register the lake's staging tables, dimensions, bridges and marts as temporary views.

    Uses the streaming star schema if it was written more recently than the batch one. If the facts are stored only
    as bridge tables, ``fact_table`` is a view that joins them.
    """
    lake = Lake(spark, out_dir)
    Staging(lake).create_views()
    views = {
        name: lake.star_table(name).read()
        for name in STAR_TABLE_SCHEMAS
        if lake.star_table(name).writes()
    }
    streaming_star = StreamingStarSchema(lake)
    if streaming_star.facts.changes.written_at() > max(
        lake.star_table(name).written_at() for name in STAR_TABLE_SCHEMAS
    ):
        star = streaming_star.read()
        views = {f"dim_{name}": df for name, df in star.dimensions.items()}
        views |= {f"bridge_{name}": df for name, df in star.bridges.items()}
    if "fact_table" not in views and all(f"bridge_{name}" in views for name in BRIDGES):
        views["fact_table"] = _build_wide_fact(
            {name: views[f"bridge_{name}"] for name in BRIDGES}
        )
    views |= {name: lake.published(name) for name in MARTS if lake.mart(name).writes()}
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def _build_wide_fact(bridges: dict[str, DataFrame]) -> DataFrame:
    creatures = bridges["species"]
    links = bridges["generation"]
    facts = creatures.join(links, "species_id", "left")
    for name in ("past_type", "type", "stat", "move"):
        facts = facts.join(bridges[name], "creature_id", "left")
    return union_by_name(
        [facts, find_unmatched_links(creatures, links).select("generation_id")]
    ).select(*FACT_COLUMNS)
