"""Fetch stage jobs: build work lists, route responses and land the full catalog.

The HTTP requests are made elsewhere. These jobs read the recorded API responses.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    format_string,
    from_json,
    lit,
    map_keys,
    posexplode,
    some,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from starhatch.folders import get_size_bytes
from starhatch.functions.basics import whole_number
from starhatch.functions.jsontext import (
    format_json_member,
    format_json_object,
    parse_members,
)
from starhatch.functions.records import (
    CREATURE_COLUMNS,
    GENERATION_COLUMNS,
    WANTED_KEYS,
)
from starhatch.functions.urls import route, tail_segment, url_id
from starhatch.operators.copies import deduplicate_by_key
from starhatch.operators.frames import with_column_computed_once
from starhatch.operators.joins import Lookup, lookup_join
from starhatch.operators.keyed import get_latest_records
from starhatch.plans.landing import (
    build_keyed_document,
    land_feed,
    land_names,
    split_valid_and_rejected,
)
from starhatch.schemas import FEEDS, NAME_FEEDS, RECORD_FEEDS
from starhatch.scratch import materialize
from starhatch.session import together
from starhatch.sinks.lake import Lake
from starhatch.sources.api import (
    LISTING_ORDER,
    RESPONSE_ORDER,
    parse_valid_listings,
    listed_urls,
    parse_listings,
    parse_responses,
)
from starhatch.sources.tables import read_table

ROUTED_RESPONSE_SCHEMA = (
    "response_id bigint, route string, url_segment string, outcome string, body_id bigint, "
    "run_id bigint, url string, fetched_at timestamp_ntz, status int, body string"
)


def _read_run_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_table(spark, data_dir, "api_listings").filter(
        col("run_id").isNotNull()
    )
    return parse_valid_listings(listings, *RECORD_FEEDS).select(
        "run_id", "feed", *LISTING_ORDER, listed_urls().alias("urls")
    )


def fetch_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's work list: the URLs of its latest creature listing, then those of its generation listing.

    Returns one row per ``run_id`` and 1-based ``position``. Source order and duplicates are preserved because
    this is the queue the fetcher consumes; only entries without a URL are dropped.
    """
    listings = get_latest_records(
        _read_run_listings(spark, data_dir), ["run_id", "feed"], LISTING_ORDER
    )
    entries = transform("urls", lambda url: struct("feed", url.alias("url")))
    feed_entries = [
        coalesce(F.max(when(col("feed") == feed, col("entries"))), array())
        for feed in RECORD_FEEDS
    ]
    runs = (
        listings.withColumn("entries", entries)
        .groupBy("run_id")
        .agg(concat(*feed_entries).alias("entries"))
    )
    worklist = runs.select("run_id", posexplode("entries").alias("index", "entry"))
    worklist = worklist.select(
        "run_id", (col("index") + 1).cast("bigint").alias("position"), "entry.*"
    )
    return Lake(spark, out_dir).table("fetch/run_worklists").replace(worklist)


def resume_fetch_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's remaining work list: the URLs it listed but has no valid response for.

    Returns one row per run and URL, with the run's number of ``attempts`` and their ``last_status``, which is 200
    if only the body was invalid. ``fetched_elsewhere`` flags URLs that need no new request because a valid response
    was received outside the run.
    """
    worklist = (
        _read_run_listings(spark, data_dir)
        .select("run_id", explode("urls").alias("url"))
        .distinct()
    )
    responses = parse_responses(read_table(spark, data_dir, "api_responses"))
    responses = responses.select(
        "run_id", "url", *RESPONSE_ORDER, "status", col("reason").isNull().alias("done")
    )
    attempted = get_latest_records(
        responses.distinct(),
        ["run_id", "url"],
        RESPONSE_ORDER,
        attempts=count("*"),
        done=some("done"),
    )
    attempted = materialize(attempted.drop(*RESPONSE_ORDER))
    remaining = worklist.join(attempted, ["run_id", "url"], "left").filter(
        ~col("done").eqNullSafe(True)
    )
    fetched = (
        attempted.filter("done")
        .select("url", col("done").alias("fetched_elsewhere"))
        .distinct()
    )
    remaining = lookup_join(remaining, fetched, ["url"], "left", costly=True)
    remaining = remaining.fillna({"attempts": 0, "fetched_elsewhere": False})
    remaining = remaining.select(
        "run_id",
        "url",
        "attempts",
        col("status").alias("last_status"),
        "fetched_elsewhere",
    )
    return Lake(spark, out_dir).table("fetch/remaining_worklists").replace(remaining)


def route_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route each response to its endpoint's target, or quarantine it with a rejection reason.

    The targets (creature, generation, quarantine) are partitions of ``fetch/routed``, populated in a single write.
    Returns one row per response, whose ``outcome`` is ok, unrouted, no_answer, http_error, bad_body or bad_id.
    """
    is_valid = col("reason").isNull()
    responses = deduplicate_by_key(
        read_table(spark, data_dir, "api_responses"), ["response_id"]
    )
    routed = parse_responses(responses).withColumns(
        {
            "url_segment": tail_segment(col("url")),
            "outcome": coalesce("reason", lit("ok")),
            "body_id": when(is_valid, col("body_id")),
            "target": when(is_valid, col("route")).otherwise("quarantine"),
        }
    )
    stored = (
        Lake(spark, out_dir)
        .table("fetch/routed", ROUTED_RESPONSE_SCHEMA, split_by="target")
        .replace(routed)
    )
    return stored.select("response_id", "route", "url_segment", "outcome", "body_id")


def project_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid response to its top-level ``WANTED_KEYS``, and list the dropped and absent keys.

    ``record`` is JSON text with the retained values unchanged at every depth. A null-valued key counts as present.
    """
    responses = read_table(spark, data_dir, "api_responses").withColumn(
        "route", route(col("url"))
    )
    successful = responses.filter((col("status") == 200) & col("route").isNotNull())
    parsed = with_column_computed_once(
        deduplicate_by_key(successful, ["response_id"]),
        "members",
        parse_members(col("body")),
    )
    id_array_json = format_string("[%s]", try_element_at("members", lit("id")))
    body_id = whole_number(from_json(id_array_json, "array<string>")[0])
    wanted_keys = coalesce(
        *(
            when(col("route") == name, lit(list(keys)))
            for name, keys in WANTED_KEYS.items()
        )
    )
    present_keys = map_keys("members")

    def format_member(key: Column) -> Column:
        return format_json_member(key, try_element_at("members", key))

    return parsed.filter(body_id.isNotNull()).select(
        "response_id",
        "route",
        sort_array(array_except(present_keys, wanted_keys)).alias("dropped_keys"),
        sort_array(array_except(wanted_keys, present_keys)).alias("absent_keys"),
        format_json_object(transform(wanted_keys, format_member)).alias("record"),
    )


def fetch_and_land_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land all four feeds from the recorded responses, and report listed, landed and missing counts per feed.

    Only URLs found in a valid listing are landed, each from its latest valid response; invalid records are
    quarantined. ``listed``, ``landed`` and ``missing`` count distinct URLs, and ``ids`` counts their distinct ids.

    Each stage logs its outcome to ``logs/fetch.log``, and failures are logged and re-raised. A feed is fully
    overwritten, and only if it has changed, so the job is safe to rerun.
    """
    lake = Lake(spark, out_dir)
    journal = lake.journal()

    def run_names_stage(listings: DataFrame) -> None:
        with journal.stage("Landing names"):
            land_names(listings.filter(col("feed").isin(*NAME_FEEDS)), lake)

    def run_records_stage(worklist: Lookup) -> DataFrame:
        with journal.stage("Landing records"):
            return land_listed_responses(
                read_table(spark, data_dir, "api_responses"), worklist, lake
            )

    with journal.stage("Fetch"):
        with journal.stage("Listing urls"):
            valid_listings, url_lookup = build_work_list(
                read_table(spark, data_dir, "api_listings"), lake
            )
        _, landed = together(
            spark,
            lambda: run_names_stage(valid_listings),
            lambda: run_records_stage(url_lookup),
        )
    return _build_landing_report(valid_listings, landed)


def _explode_feed_urls(listings: DataFrame) -> DataFrame:
    return listings.select("feed", explode(listed_urls()).alias("url"))


def build_work_list(listings: DataFrame, lake: Lake) -> tuple[DataFrame, Lookup]:
    """Write the work list of creature and generation URLs, and return the valid listings and that work list."""
    is_rejected = col("reason").isNotNull()
    parsed = materialize(
        parse_listings(listings, *FEEDS).withColumn(
            "body", when(is_rejected, col("body"))
        )
    )
    valid_listings = parsed.filter(~is_rejected)
    urls = (
        _explode_feed_urls(valid_listings.filter(col("feed").isin(*RECORD_FEEDS)))
        .select("url")
        .distinct()
    )
    table = lake.table("fetch/worklist")
    worklist, _ = together(
        lake.spark,
        lambda: table.replace(urls),
        lambda: lake.quarantine("listings").replace(
            parsed.filter(is_rejected).drop("announced", "results").distinct()
        ),
    )
    return valid_listings, Lookup.of_stored(
        worklist, get_size_bytes(lake.spark, *table.current_paths()), ["url"]
    )


def land_listed_responses(
    responses: DataFrame, worklist: Lookup, lake: Lake, delivery: int | None = None
) -> DataFrame:
    """Land the latest valid response for each URL on the work list, and return the landed URLs with their ids."""
    parsed = parse_responses(
        worklist.prefilter(responses), *CREATURE_COLUMNS, *GENERATION_COLUMNS
    )
    valid, rejected = split_valid_and_rejected(parsed, "url")
    if not worklist.is_small:
        # Defer the join with a large work list until the responses are deduplicated and valid bodies are dropped.
        valid, rejected = materialize(worklist.join(valid, "left_semi")), worklist.join(
            rejected, "left_semi"
        )
    creatures = valid.filter(col("route") == "creature").select(
        "body_id", *RESPONSE_ORDER, *CREATURE_COLUMNS
    )
    creatures = get_latest_records(creatures, ["body_id"], RESPONSE_ORDER)
    pages = valid.filter(col("route") == "generation")
    together(
        lake.spark,
        lambda: land_feed(
            lake,
            "creature",
            creatures.select(build_keyed_document("creature")),
            delivery,
        ),
        lambda: land_feed(
            lake,
            "generation",
            pages.select(build_keyed_document("generation")),
            delivery,
        ),
        lambda: lake.quarantine(
            f"delivery{delivery}_responses" if delivery else "responses"
        ).replace(rejected),
    )
    return valid.select("url", "body_id")


def _build_landing_report(listings: DataFrame, landed: DataFrame) -> DataFrame:
    landed_id = when(col("feed").isin(*RECORD_FEEDS), col("body_id")).otherwise(
        url_id(col("url"))
    )
    urls = (
        _explode_feed_urls(listings)
        .distinct()
        .join(landed, "url", "left")
        .select("feed", "url", landed_id.alias("id"))
    )
    all_feeds = listings.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(FEEDS))).alias("feed")
    )
    return (
        urls.unionByName(all_feeds, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            count("url").alias("listed"),
            count("id").alias("landed"),
            (count("url") - count("id")).alias("missing"),
            count_distinct("id").alias("ids"),
        )
    )
