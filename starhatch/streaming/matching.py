"""Join the stream of listed URLs with the stream of API responses.

Spark's stream-stream outer join requires a watermark, which would drop late rows and delay the last hour of output.
Instead, both sides are persisted, and each batch recomputes the matches for only the URLs it affects.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, struct, when

from starhatch.functions.basics import elapsed
from starhatch.operators.frames import union_by_name
from starhatch.operators.sequences import Ordered, first_after
from starhatch.schemas import RECORD_FEEDS
from starhatch.scratch import materialize
from starhatch.session import together
from starhatch.sinks.lake import Lake
from starhatch.sources.api import (
    RESPONSE_ORDER,
    parse_valid_listings,
    parse_valid_responses,
    listed_urls,
)
from starhatch.sources.tables import stream_table
from starhatch.streaming.runner import process_available_batches

FETCH_DEADLINE = timedelta(hours=1)

REQUEST_KEY = ("run_id", "url")
RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, url string, fetched_at timestamp_ntz"
)
MATCH_SCHEMA = "listing_id bigint, url string, run_id bigint, response_id bigint, delay_ms bigint, fetched_at timestamp_ntz"


def match_first_responses(events: DataFrame) -> DataFrame:
    """Match each listed URL (``listing_id`` set) to its first response (``response_id`` set) within the deadline.

    Events are ordered by time per run and URL, with listings before responses on ties. Each listing takes the next
    response in that order, which avoids joining every listing to every response.
    """
    response = when(col("response_id").isNotNull(), struct(*RESPONSE_ORDER))
    ordered_events = Ordered.by_range(
        events.distinct(), REQUEST_KEY, [*RESPONSE_ORDER, "listing_id"]
    )
    listings = ordered_events.scan(answer=first_after(response)).rows.filter(
        col("listing_id").isNotNull()
    )
    match = when(
        col("answer.fetched_at") - col("fetched_at") <= lit(FETCH_DEADLINE),
        col("answer"),
    )
    delay = elapsed(col("fetched_at"), match["fetched_at"], timedelta(milliseconds=1))
    return listings.withColumns(
        {"response_id": match["response_id"], "delay_ms": delay}
    )


def stream_listed_fetch_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each listed URL to the first valid response its run fetched within an hour, and record the delay.

    Returns one row per creature or generation listing and URL. A null ``response_id`` means the URL was not fetched
    in time or its response has not arrived yet. Either side of the join may arrive first.
    """
    lake = Lake(spark, out_dir)
    response_table = lake.keyed_table(
        "monitors/answers", RESPONSE_SCHEMA, ["response_id"], REQUEST_KEY
    )
    match_table = lake.keyed_table(
        "monitors/listed_fetches", MATCH_SCHEMA, ["listing_id", "url"], REQUEST_KEY
    )
    common_columns = [*REQUEST_KEY, "fetched_at"]

    def apply_batch(events: DataFrame, batch_id: int) -> None:
        events = materialize(events.distinct())
        affected_keys = events.select(*REQUEST_KEY)
        existing = [
            match_table.before(batch_id, affected_keys).select(
                "listing_id", *common_columns
            ),
            response_table.before(batch_id, affected_keys),
        ]
        together(
            spark,
            lambda: match_table.upsert(
                match_first_responses(union_by_name([*existing, events])), batch_id
            ),
            lambda: response_table.upsert(
                events.filter(col("response_id").isNotNull()), batch_id
            ),
        )

    listings = parse_valid_listings(
        stream_table(spark, data_dir, "api_listings", files_per_batch), *RECORD_FEEDS
    )
    listing_events = listings.withColumn("url", explode(listed_urls())).select(
        "listing_id", *common_columns
    )
    responses = parse_valid_responses(
        stream_table(spark, data_dir, "api_responses", files_per_batch)
    )
    response_events = responses.select("response_id", *common_columns)
    process_available_batches(
        union_by_name([listing_events, response_events]).filter(
            col("run_id").isNotNull()
        ),
        lake,
        "listed_fetches",
        apply_batch,
    )
    return match_table.read().drop("fetched_at")
