"""Streaming ingestion of landing files and API responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    first,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    size,
    struct,
    when,
)

from starhatch.functions.basics import fingerprint
from starhatch.operators.copies import deduplicate_by_key
from starhatch.operators.frames import union_by_name
from starhatch.plans.fetch import land_listed_responses, build_work_list
from starhatch.plans.landing import land_names
from starhatch.plans.staging import Staging
from starhatch.schemas import NAME_FEEDS
from starhatch.scratch import materialize
from starhatch.session import together
from starhatch.sinks.lake import Lake
from starhatch.sources.api import parse_valid_responses
from starhatch.sources.landing import filter_feed_files
from starhatch.sources.staging import (
    parse_creature_records,
    generation_members,
    listing_entries,
    filter_valid,
)
from starhatch.sources.tables import read_table, stream_table
from starhatch.streaming.runner import process_available_batches, deduplicate_stream

RESPONSE_TABLES = ("api_responses", "later_responses")
CONTENT_KEY = ("url", "digest")
OCCURRENCES_SCHEMA = (
    "first_response_id bigint, url string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "sightings bigint, digest binary"
)


def auto_ingest(files: DataFrame, lake: Lake) -> Staging:
    """Stage a stream of feed files. Staging tracks loaded files, so redeliveries and restarts are idempotent."""
    staging = Staging(lake)
    process_available_batches(
        files,
        lake,
        "staging",
        lambda batch_df, _: staging.load(deduplicate_by_key(batch_df, ["file_id"])),
    )
    staging.create_views()
    return staging


def stream_stage_landing_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stage each incoming feed file exactly once, even if it reuses the path of an earlier file.

    Returns the load history: whether each file was loaded or rejected as malformed, and the documents and
    top-level members it produced.
    """
    files = filter_feed_files(
        stream_table(spark, data_dir, "landing_files", files_per_batch)
    )
    return auto_ingest(files, Lake(spark, out_dir)).load_history()


def _summarise_ingested_records(staging: Staging) -> DataFrame:
    def read_documents(*feeds: str) -> DataFrame:
        delivery = (
            regexp_extract("path", r"-delivery([0-9]+)/[^/]+\z", 1)
            .try_cast("int")
            .alias("delivery")
        )
        return union_by_name(staging.table(feed) for feed in feeds).select(
            "feed", "json_data", delivery
        )

    def select_summary_columns(
        records: DataFrame, feed: str, **array_columns: str
    ) -> DataFrame:
        sizes = (
            size(array_compact(column)).alias(name)
            for name, column in array_columns.items()
        )
        return records.select(
            "delivery",
            lit(feed).alias("feed"),
            col(f"{feed}_id").alias("id"),
            "name",
            *sizes,
        )

    creatures = parse_creature_records(
        read_documents("creature"), "name", "move_ids", "type_ids", "stats"
    )
    records = [
        select_summary_columns(
            creatures, "creature", moves="move_ids", types="type_ids", stats="stats.id"
        ),
        select_summary_columns(
            filter_valid(generation_members(read_documents("generation"))),
            "generation",
            species="species_entries.id",
        ),
        filter_valid(listing_entries(read_documents(*NAME_FEEDS))),
    ]
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("moves", "types", "stats", "species")
    )
    grouped = (
        union_by_name(records)
        .filter(isnotnull("delivery"))
        .groupBy("delivery", "feed", "id")
    )
    return grouped.agg(
        count("*").alias("records"), F.min("name").alias("name"), *totals
    )


def ingest_fetched_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each delivery of responses to the lake's landing directory and stage it with auto-ingest.

    Each delivery lands the latest valid response per listed URL, and the first also lands the type and move names.
    Invalid responses are quarantined, and each stage is recorded once in the shared log. Returns a staging summary
    per ``delivery``, ``feed`` and ``id``: the record count, the minimum name, and the counts of linked entries.
    """
    lake = Lake(spark, out_dir)
    journal = lake.journal()
    with journal.stage("Listing the deliveries", once=True):
        listings, worklist = build_work_list(
            read_table(spark, data_dir, "api_listings"), lake
        )
        land_names(listings.filter(col("feed").isin(*NAME_FEEDS)), lake, delivery=1)
    for delivery, table in enumerate(RESPONSE_TABLES, 1):
        with journal.stage(f"Landing delivery {delivery}", once=True):
            land_listed_responses(
                read_table(spark, data_dir, table), worklist, lake, delivery
            )
        with journal.stage(f"Staging delivery {delivery}", once=True):
            auto_ingest(
                filter_feed_files(stream_table(spark, lake.root, "landing_files")), lake
            )
    return _summarise_ingested_records(Staging(lake))


def _merge_occurrences(occurrences: DataFrame, *extra_aggs: Column) -> DataFrame:
    arrival_order = when(
        col("first_seen").isNotNull(), struct("first_seen", "first_response_id")
    )
    return occurrences.groupBy(*CONTENT_KEY).agg(
        min_by("first_response_id", arrival_order).alias("first_response_id"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        *extra_aggs,
    )


def _to_occurrences(responses: DataFrame) -> DataFrame:
    """Deduplicate valid responses by id and map each to a single occurrence of its content."""
    valid_responses = parse_valid_responses(responses).select(
        "response_id", *CONTENT_KEY, "fetched_at"
    )
    return deduplicate_stream(valid_responses, ["response_id"]).select(
        col("response_id").alias("first_response_id"),
        *CONTENT_KEY,
        col("fetched_at").alias("first_seen"),
        col("fetched_at").alias("last_seen"),
        lit(1).alias("sightings"),
    )


def stream_distinct_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Drop unchanged re-fetches: pass on each distinct body of a url once, to ``fetch/contents``.

    Only good answers count, and bodies are compared as text. Returns one row per content, with its earliest answer,
    when it was first and last seen, and how often.
    """
    lake = Lake(spark, out_dir)
    contents = lake.table("fetch/contents", "url string, digest binary, body string")
    occurrences = lake.keyed_table(
        "fetch/sightings", OCCURRENCES_SCHEMA, CONTENT_KEY, indexed_by=CONTENT_KEY
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = _merge_occurrences(
            batch_df, first("body", ignorenulls=True).alias("body")
        )
        incoming = materialize(incoming.filter(col("sightings") > 0))
        existing = occurrences.before(batch_id, incoming.select(*CONTENT_KEY))
        together(
            spark,
            lambda: contents.append(
                incoming.join(existing, list(CONTENT_KEY), "left_anti"),
                f"batch{batch_id}",
            ),
            lambda: occurrences.upsert(
                _merge_occurrences(union_by_name([existing, incoming])), batch_id
            ),
        )

    responses = stream_table(spark, data_dir, "api_responses", files_per_batch).filter(
        col("status") == 200
    )
    responses = responses.withColumn("digest", fingerprint(col("body")))
    # Bodies bypass the stateful operator, so they are shuffled only once, after being deduplicated within each task.
    combined = union_by_name(
        [_to_occurrences(responses), responses.select(*CONTENT_KEY, "body")]
    )
    process_available_batches(
        combined, lake, "distinct_responses", apply_batch, mode="update"
    )
    return occurrences.read().drop("digest")
