"""End-to-end jobs that span all warehouse layers: staging, storage and marts.

Each file is staged once, and each staging load is parsed once. Every downstream table is tagged with the
staging version it was built from, so a rerun after an interruption writes only what is still missing.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starhatch.functions.records import CREATURE_COLUMNS
from starhatch.operators.copies import deduplicate_by_key
from starhatch.operators.frames import union_by_name
from starhatch.operators.keyed import get_latest_records
from starhatch.plans import marts
from starhatch.plans.dimensions import get_latest_names, explode_stats, store_dimension
from starhatch.plans.facts import (
    build_quarantine_rows,
    bridges,
    build_list_bridge,
    store_bridge,
)
from starhatch.plans.fetch import fetch_and_land_catalog
from starhatch.plans.landing import build_keyed_document
from starhatch.plans.publishing import StarSchema, publish_marts_from_star
from starhatch.plans.staging import STAGED_ORDER, Staging
from starhatch.schemas import NAME_FEEDS
from starhatch.session import together
from starhatch.sinks.lake import Lake
from starhatch.sources.api import RESPONSE_ORDER, parse_valid_responses, filter_by_route
from starhatch.sources.landing import filter_feed_files
from starhatch.sources.staging import (
    generation_members,
    listing_entries,
    filter_valid,
    species_entries,
    extract_species_links,
    typed_members,
)
from starhatch.sources.tables import read_table


def _parsed(
    staging: Staging,
    lake: Lake,
    name: str,
    feeds: Sequence[str],
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally parse new staging loads of the given feeds into a typed table, and return its contents."""
    columns = ["feed", "json_data", *STAGED_ORDER]
    table = lake.table(f"typed/{name}")
    processed_tags = {write.tag for write in table.writes()}
    for load in staging.loads():
        if (tag := load.path.rpartition("/")[2]) not in processed_tags:
            table.append(parse(staging.loaded(load, *feeds).select(*columns)), tag)
    return (
        table.read() if table.writes() else parse(staging.documents().select(*columns))
    )


def _parse_creature_members(staging: Staging, lake: Lake) -> DataFrame:
    parse = partial(typed_members, feed="creature", columns=CREATURE_COLUMNS)
    return _parsed(staging, lake, "creature_members", ["creature"], parse)


def load_star(staging: Staging, lake: Lake) -> StarSchema:
    """Parse new staging loads into typed tables, then load the dimensions and bridges from them."""
    tag = staging.version
    creature_records, generations, entries = together(
        lake.spark,
        lambda: _parse_creature_members(staging, lake),
        lambda: _parsed(
            staging, lake, "generation_members", ["generation"], generation_members
        ),
        lambda: _parsed(staging, lake, "listing_entries", NAME_FEEDS, listing_entries),
    )
    creatures = lake.table("typed/creatures").replace(
        get_latest_records(
            filter_valid(creature_records), ["creature_id"], STAGED_ORDER
        ),
        tag,
    )

    name_sources = {
        "generation": filter_valid(generations).withColumnRenamed(
            "generation_id", "id"
        ),
        "species": filter_valid(species_entries(generations)),
        "stat": explode_stats(creatures),
        **{
            feed: filter_valid(entries).filter(col("feed") == feed)
            for feed in NAME_FEEDS
        },
    }
    dimensions = {
        name: get_latest_names(df, ["id"], STAGED_ORDER).select("id", "name")
        for name, df in name_sources.items()
    }
    dimensions["creature"] = creatures.select("creature_id", "name")
    bridge_dfs = bridges(creatures, extract_species_links(generations))
    quarantine_rows = build_quarantine_rows(
        ["file_id", "doc_index"], creature=creature_records, generation=generations
    )
    _, *stored = together(
        lake.spark,
        lambda: lake.quarantine("record_keys").replace(quarantine_rows, tag),
        *(
            partial(store_dimension, lake, name, df, tag)
            for name, df in dimensions.items()
        ),
        *(
            partial(store_bridge, lake, name, df, tag)
            for name, df in bridge_dfs.items()
        ),
    )
    return StarSchema(
        dict(zip(dimensions, stored)), dict(zip(bridge_dfs, stored[len(dimensions) :]))
    )


def deploy_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage every version of each feed file in the landing area, load the star schema and publish the four marts.

    Uses each creature's latest record. Malformed files and members with invalid keys are quarantined. Facts are
    stored as bridges to avoid the wide fact table's fan-out. Returns one row per ``mart`` and ``id``: the creature
    count per type and per move, with unlisted ones grouped under a null id, and each creature's rating.
    """
    lake = Lake(spark, out_dir)
    staging = Staging(lake)
    staging.load(
        deduplicate_by_key(
            filter_feed_files(read_table(spark, data_dir, "landing_files")), ["file_id"]
        )
    )
    published = publish_marts_from_star(load_star(staging, lake), lake, staging.version)
    metrics = {
        "type": published["type_counts"].select("type_id", "creature_count"),
        "move": published["move"].select("move_id", "creature_count"),
        "rating": published["rating"].select("creature_id", "rating"),
    }
    return union_by_name(
        df.select(lit(mart), "*").toDF("mart", "id", "value")
        for mart, df in metrics.items()
    )


def refresh_warehouse_from_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: land the listed catalog from recorded responses, stage it and publish the four marts.

    A changed feed is landed and staged as a new snapshot, so records that the source no longer lists remain in the
    warehouse. Rerunning on the same responses adds nothing. Returns the same metrics as ``deploy_warehouse``.
    """
    lake = Lake(spark, out_dir)
    fetch_and_land_catalog(spark, data_dir, lake.root)
    return deploy_warehouse(spark, lake.root, lake.root)


def refresh_rating_from_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land and stage raw creature responses, load them into the star schema and publish the rating mart.

    Uses the latest valid response for each creature, listed or not. Each response is landed once and each file
    staged once, so later runs are incremental. Returns each creature's id, name and rating.
    """
    lake = Lake(spark, out_dir)
    responses = parse_valid_responses(
        filter_by_route(read_table(spark, data_dir, "api_responses"), "creature"),
        *CREATURE_COLUMNS,
    )
    responses = get_latest_records(
        responses.select("body_id", *RESPONSE_ORDER, *CREATURE_COLUMNS),
        ["body_id"],
        RESPONSE_ORDER,
    )
    lines = responses.select("response_id", build_keyed_document("creature"))
    lake.line_log("landed_answers", lake.feed("creature")).append_once(
        lines, ["response_id"]
    )

    staging = Staging(lake)
    staging.load(
        filter_feed_files(read_table(spark, lake.root, "landing_files"), ["creature"])
    )
    tag = staging.version
    records = filter_valid(_parse_creature_members(staging, lake)).select(
        "creature_id", "name", "stats", *STAGED_ORDER
    )
    records = lake.table("typed/creature_stats").replace(
        get_latest_records(records, ["creature_id"], STAGED_ORDER), tag
    )
    creatures, stats = together(
        spark,
        lambda: store_dimension(
            lake, "creature", records.select("creature_id", "name"), tag
        ),
        lambda: store_bridge(lake, "stat", build_list_bridge(records, "stat"), tag),
    )
    mart = marts.build_rating_mart(
        union_by_name([stats, creatures.select("creature_id")]), creatures
    )
    return lake.publish("creature_rating", mart, tag)
