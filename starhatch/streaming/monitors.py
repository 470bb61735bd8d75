"""Streaming monitors for the fetcher and its source API, computed from responses and log entries."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    octet_length,
    some,
    struct,
    to_date,
    window,
)

from starhatch.functions.basics import time_bucket
from starhatch.functions.loglines import is_level_at_least
from starhatch.functions.urls import route
from starhatch.operators.frames import union_by_name
from starhatch.scratch import materialize
from starhatch.sinks.lake import Lake
from starhatch.sources.api import LISTING_ORDER, extract_generation_counts
from starhatch.sources.runlog import is_fetch_end, parse_valid_log_entries
from starhatch.sources.tables import stream_table
from starhatch.streaming.runner import process_available_batches, deduplicate_stream

SESSION_GAP = timedelta(minutes=5)

DAY_SCHEMA = (
    "day date, readings bigint, min_count bigint, max_count bigint, last_count bigint, unstable boolean, "
    "last_reading struct<fetched_at: timestamp_ntz, listing_id: bigint>"
)
WINDOW_KEY = ("window_start", "route")
WINDOW_SCHEMA = "window_start timestamp_ntz, route string, requests bigint, errors bigint, error_share double, body_bytes bigint"
SESSION_SCHEMA = (
    "run_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "entries bigint, errors bigint, finished boolean"
)


def _aggregate_days(days: DataFrame) -> DataFrame:
    return days.groupBy("day").agg(
        F.sum("readings").alias("readings"),
        F.min("min_count").alias("min_count"),
        F.max("max_count").alias("max_count"),
        max_by("last_count", "last_reading").alias("last_count"),
        (F.min("min_count") != F.max("max_count")).alias("unstable"),
        F.max("last_reading").alias("last_reading"),
    )


def stream_daily_generation_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate generation count readings by day, and flag days with conflicting counts as ``unstable``.

    A reading is a valid generation listing that reports a count. Readings are grouped by fetch date.
    """
    lake = Lake(spark, out_dir)
    readings = extract_generation_counts(
        stream_table(spark, data_dir, "api_listings", files_per_batch)
    )
    days = deduplicate_stream(readings, ["listing_id"]).select(
        to_date("fetched_at").alias("day"),
        lit(1).alias("readings"),
        *(
            col("announced").alias(name)
            for name in ("min_count", "max_count", "last_count")
        ),
        struct(*LISTING_ORDER).alias("last_reading"),
    )
    table = lake.keyed_table("monitors/generation_count", DAY_SCHEMA, ["day"])
    process_available_batches(
        days,
        lake,
        "generation_count",
        partial(table.accumulate, add_up=_aggregate_days),
        mode="update",
    )
    return table.read().drop("last_reading")


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*WINDOW_KEY).agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        (F.sum("errors") / F.sum("requests")).alias("error_share"),
        F.sum("body_bytes").alias("body_bytes"),
    )


def stream_fetch_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate requests, errors and bytes per route over ten-minute windows that slide every five minutes.

    An error is a response with a null or non-200 status. Endpoints without a route are counted as ``other``.
    """
    lake = Lake(spark, out_dir)
    requests = stream_table(spark, data_dir, "api_responses", files_per_batch).select(
        "response_id",
        "fetched_at",
        coalesce(route(col("url")), lit("other")).alias("route"),
        (~col("status").eqNullSafe(200)).alias("failed"),
        coalesce(octet_length("body"), lit(0)).alias("body_bytes"),
    )
    windows = deduplicate_stream(requests, ["response_id"]).select(
        window("fetched_at", "10 minutes", "5 minutes")["start"].alias("window_start"),
        "route",
        lit(1).alias("requests"),
        col("failed").cast("int").alias("errors"),
        "body_bytes",
    )
    table = lake.keyed_table(
        "monitors/fetch_windows", WINDOW_SCHEMA, WINDOW_KEY, indexed_by=["window_start"]
    )
    process_available_batches(
        windows,
        lake,
        "fetch_windows",
        partial(table.accumulate, add_up=_aggregate_windows),
        mode="update",
    )
    return table.read()


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    merged = intervals.groupBy("run_id", group_key.alias("group")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("entries").alias("entries"),
        F.sum("errors").alias("errors"),
        some("finished").alias("finished"),
    )
    return merged.drop("group")


def merge_sessions(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge individual log entries, given in the session schema, into the existing sessions.

    Entries in the same ``SESSION_GAP``-sized time bucket always share a session, so they are pre-aggregated. The
    window function then processes at most two rows per run and bucket, regardless of log volume.
    """
    buckets = _merge_intervals(entries, time_bucket(col("session_start"), SESSION_GAP))
    run_window = Window.partitionBy("run_id").orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = union_by_name([existing, buckets]).withColumn(
        "opens", col("session_start") - previous_end > lit(SESSION_GAP)
    )
    return _merge_intervals(
        intervals.withColumn("session", count_if("opens").over(run_window)),
        col("session"),
    )


def stream_log_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each run's log to reveal stalled or crashed runs.

    More than five minutes of inactivity ends a session, and ``finished`` marks the session in which the fetch ended.
    A late-arriving entry may merge two existing sessions, in which case the later one is deleted.
    """
    lake = Lake(spark, out_dir)
    key = ["run_id", "session_start"]
    sessions = lake.keyed_table(
        "monitors/log_sessions", SESSION_SCHEMA, key, indexed_by=["run_id"]
    )

    def apply_batch(entries: DataFrame, batch_id: int) -> None:
        entries = materialize(entries)
        existing = sessions.before(batch_id, entries.select("run_id"))
        merged = merge_sessions(existing, entries)
        sessions.upsert(
            merged,
            batch_id,
            removed=existing.select(*key).join(merged, key, "left_anti"),
        )

    entries = parse_valid_log_entries(
        stream_table(spark, data_dir, "run_log", files_per_batch)
    ).select(
        "run_id",
        "line_no",
        col("logged_at").alias("session_start"),
        col("logged_at").alias("session_end"),
        lit(1).alias("entries"),
        is_level_at_least(col("level"), "ERROR").cast("int").alias("errors"),
        is_fetch_end().alias("finished"),
    )
    process_available_batches(
        deduplicate_stream(entries, ["run_id", "line_no"]),
        lake,
        "log_sessions",
        apply_batch,
        mode="update",
    )
    return sessions.read()
