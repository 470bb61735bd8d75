"""Parse recorded API responses into typed rows.

A response is *valid* if it has status 200 and a JSON object body; a record response also needs a known endpoint
and an integer ID. Duplicate deliveries are not removed here. Callers deduplicate after parsing, once rows are
narrow, to avoid shuffling response bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, when

from starhatch.functions.basics import whole_number
from starhatch.functions.jsontext import parse_as
from starhatch.functions.records import FETCHED_FIELDS, build_struct_schema
from starhatch.functions.urls import route, tail_segment
from starhatch.operators.frames import with_column_computed_once

LISTING_ORDER = ("fetched_at", "listing_id")
RESPONSE_ORDER = ("fetched_at", "response_id")


def _transport_error_reason(parsed: Column) -> Column:
    status = col("status")
    return (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(parsed.isNull(), "bad_body")
    )


def _with_parsed_body(df: DataFrame, schema: str) -> DataFrame:
    return with_column_computed_once(
        df, "_parsed", when(col("status") == 200, parse_as(col("body"), schema))
    )


def parse_listings(listings: DataFrame, *feeds: str, entries: bool = True) -> DataFrame:
    """Parse listings for the given feeds (default: all), adding ``feed``, the ``announced`` count and ``results``.

    ``reason`` holds the rejection reason; it is null for status 200 with a JSON object body.
    """
    listings = listings.withColumn("feed", tail_segment(col("url")))
    if feeds:
        listings = listings.filter(col("feed").isin(*feeds))
    parsed = col("_parsed")
    fields_ddl = "count:string"
    columns = {
        "reason": _transport_error_reason(parsed),
        "announced": whole_number(parsed["count"]),
    }
    if entries:
        fields_ddl += ",results:array<struct<name:string,url:string>>"
        columns["results"] = coalesce(parsed["results"], array())
    return (
        _with_parsed_body(listings, f"struct<{fields_ddl}>")
        .withColumns(columns)
        .drop("_parsed")
    )


def parse_valid_listings(
    listings: DataFrame, *feeds: str, entries: bool = True
) -> DataFrame:
    """Return only the valid rows from ``parse_listings``."""
    parsed_df = parse_listings(
        listings.filter(col("status") == 200), *feeds, entries=entries
    )
    return parsed_df.filter(col("reason").isNull()).drop("reason", "status", "body")


def listed_urls() -> Column:
    """Return the non-null entry URLs of a parsed listing, preserving order and duplicates."""
    return array_compact(col("results.url"))


def extract_generation_counts(listings: DataFrame) -> DataFrame:
    """Return each generation count reported by the API, as ``listing_id``, ``fetched_at`` and ``announced``."""
    valid_df = parse_valid_listings(listings, "generation", entries=False)
    return valid_df.filter(col("announced").isNotNull()).select(
        "listing_id", "fetched_at", "announced"
    )


def parse_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Parse record responses, adding ``route``, ``body_id`` and the requested typed columns.

    ``reason`` holds the rejection reason: unrouted, no_answer, http_error, bad_body or bad_id.
    It is null for valid responses.
    """
    fields = {name: FETCHED_FIELDS[name] for name in ("body_id", *columns)}
    parsed = col("_parsed")
    df = _with_parsed_body(
        responses.withColumn("route", route(col("url"))),
        build_struct_schema(fields.values()),
    )
    df = df.withColumns({name: field.read(parsed) for name, field in fields.items()})
    reason = coalesce(
        when(col("route").isNull(), "unrouted"),
        _transport_error_reason(parsed),
        when(col("body_id").isNull(), "bad_id"),
    )
    return df.withColumn("reason", reason).drop("_parsed")


def parse_valid_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return only the valid rows from ``parse_responses``."""
    parsed_df = parse_responses(responses.filter(col("status") == 200), *columns)
    return parsed_df.filter(col("reason").isNull()).drop("reason", "status")


def filter_by_route(responses: DataFrame, route_name: str) -> DataFrame:
    """Filter responses to one endpoint without parsing their bodies."""
    return responses.filter(route(col("url")) == route_name)
