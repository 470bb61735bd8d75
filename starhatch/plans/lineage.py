"""Record-level lineage across the pipeline stages."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, when

from starhatch.functions.basics import transform_or_empty, whole_number
from starhatch.functions.jsontext import object_keys
from starhatch.functions.urls import url_id
from starhatch.operators.frames import union_by_name
from starhatch.sources.api import (
    parse_valid_listings,
    parse_valid_responses,
    listed_urls,
    filter_by_route,
)
from starhatch.sources.landing import filter_feed_files, explode_file_documents
from starhatch.sources.star import filter_creature_rows
from starhatch.sources.tables import read_table

# Stages from last to first, each mapped to the column that shows a creature has reached it.
PIPELINE_STAGES = {
    "warehouse": "fact_rows",
    "staged": "staged_at",
    "landed": "landed_at",
    "fetched": "fetched_at",
    "listed": "listed_at",
}


def _explode_record_ids() -> Column:
    return explode(transform_or_empty(object_keys(col("json_data")), whole_number))


def trace_creature_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each creature id through the pipeline, to explain why it is missing or stale in a mart.

    Returns the latest time it was listed, successfully fetched, landed and staged, each null if never, and
    its row count in the wide fact table. ``reached`` is the furthest stage it has reached.
    """
    read = partial(read_table, spark, data_dir)
    listed_ids = explode(transform_or_empty(listed_urls(), url_id))
    landed_docs = explode_file_documents(
        filter_feed_files(read("landing_files"), ["creature"])
    )
    stage_dfs = {
        "listed_at": parse_valid_listings(read("api_listings"), "creature").select(
            listed_ids, "fetched_at"
        ),
        "fetched_at": parse_valid_responses(
            filter_by_route(read("api_responses"), "creature")
        ).select("body_id", "fetched_at"),
        "landed_at": landed_docs.select(_explode_record_ids(), "modified_at"),
        "staged_at": read("staged_documents")
        .filter(col("feed") == "creature")
        .select(_explode_record_ids(), "copied_at"),
        "fact_rows": read("fact_table").groupBy("creature_id").count(),
    }
    stage_records = union_by_name(
        df.toDF("creature_id", column) for column, df in stage_dfs.items()
    )
    creatures = (
        filter_creature_rows(stage_records)
        .groupBy("creature_id")
        .agg(*(F.max(column).alias(column) for column in stage_dfs))
    )
    furthest_stage = coalesce(
        *(
            when(col(column).isNotNull(), stage)
            for stage, column in PIPELINE_STAGES.items()
        )
    )
    return creatures.withColumn("reached", furthest_stage).fillna({"fact_rows": 0})
