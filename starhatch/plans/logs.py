"""Jobs that write, parse and reconcile the fetcher's log, and the daily monitor that appends to it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    format_string,
    lag,
    lit,
    max_by,
    regexp_extract,
    size,
    struct,
    to_date,
    trim,
    when,
)

from starhatch.functions.basics import DIGITS, elapsed, whole_number
from starhatch.functions.loglines import is_level_at_least, first_number, format_line
from starhatch.functions.urls import tail_segment, strip_query_string
from starhatch.operators.sequences import Ordered, last_so_far, with_global_row_number
from starhatch.schemas import RECORD_FEEDS
from starhatch.scratch import materialize
from starhatch.sinks.lake import Lake
from starhatch.sources.api import (
    LISTING_ORDER,
    extract_generation_counts,
    parse_valid_listings,
    listed_urls,
    parse_listings,
)
from starhatch.sources.runlog import is_fetch_end, parse_valid_log_entries, parse_lines
from starhatch.sources.tables import read_table

_LISTED_PATTERN = rf"\AListed ({DIGITS}) (?:urls|names) at ([^ ]*)"
_FETCH_START_PATTERN = rf"\AFetch begins for ({DIGITS}) urls"


def append_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a line for every list request to the shared log, and return the lines.

    A valid response that includes a count is logged as INFO and any other as ERROR, with the request's timestamp.
    The append is idempotent: reruns skip requests that are already logged.
    """
    listings = parse_listings(
        read_table(spark, data_dir, "api_listings"), entries=False
    )
    has_count = col("announced").isNotNull()
    base_url = strip_query_string(col("url"))
    item_label = when(col("feed").isin(*RECORD_FEEDS), "urls").otherwise("names")
    level = when(has_count, "INFO").otherwise("ERROR")
    success_message = format_string(
        "Got %d %s from %s", "announced", item_label, base_url
    )
    message = when(has_count, success_message).otherwise(
        format_string("Failed to list %s", base_url)
    )
    line = format_line(col("fetched_at"), level, message)
    lines = materialize(
        listings.select(
            "listing_id", level.alias("level"), line.alias("line")
        ).distinct()
    )
    lake = Lake(spark, out_dir)
    lake.line_log("listings", lake.log()).append_once(lines, ["listing_id"])
    return lines


def daily_generation_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Record how many generations the source reported each day, and the change since the last day with a reading.

    Runs for all days, or for one ``day`` (yyyy-mm-dd). Each day's line is appended to the shared log once. A
    single-day run reads incrementally, starting from the latest earlier day already in the log.
    """
    lake = Lake(spark, out_dir)
    log = lake.line_log("generation_count", lake.log())
    listings = read_table(spark, data_dir, "api_listings")
    if day:
        listings = listings.filter(
            col("fetched_at") < date_add(lit(day), 1).cast("timestamp_ntz")
        )
    if day and log.ledger.writes():
        (watermark,) = (
            log.ledger.read().filter(col("day") < day).agg(F.max("day")).first()
        )
        listings = (
            listings.filter(col("fetched_at") >= lit(watermark).cast("timestamp_ntz"))
            if watermark
            else listings
        )
    readings = (
        extract_generation_counts(listings)
        .distinct()
        .groupBy(to_date("fetched_at").alias("day"))
    )
    daily_counts = readings.agg(
        F.max(struct(*LISTING_ORDER, "announced")).alias("last"),
        F.count("*").alias("readings"),
    )
    count = col("last.announced")
    message = format_string("Current number of generations is %d", count)
    # An unpartitioned window is safe here: there is only one row per calendar day.
    day_window = Window.orderBy("day")
    daily_counts = daily_counts.select(
        "day",
        count.alias("generation_count"),
        "readings",
        (count - lag(count).over(day_window)).alias("change"),
        datediff("day", lag("day").over(day_window)).alias("days_since"),
        format_line(col("last.fetched_at"), lit("INFO"), message).alias("line"),
    )
    daily_counts = materialize(
        daily_counts.filter(col("day") == day) if day else daily_counts
    )
    log.append_once(daily_counts, ["day"])
    return daily_counts


def parse_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the text log as a typed table, with one row per non-blank line.

    Each entry is parsed into timestamp, level and message. A stack trace line or malformed line has only a message,
    and ``entry_line_no`` links it to the preceding entry in the same run.
    """
    lines = parse_lines(
        read_table(spark, data_dir, "run_log").filter(trim("line") != "").distinct()
    ).drop("line")
    is_entry = col("logged_at").isNotNull()
    linked_lines = Ordered.by_counter(lines, ["run_id"], "line_no")
    linked_lines = linked_lines.scan(
        entry_line_no=last_so_far(when(is_entry, col("line_no")))
    ).rows
    number = when(is_entry, first_number(col("message"))).alias("first_number")
    parsed = linked_lines.select(
        "run_id", "line_no", "logged_at", "level", "message", number, "entry_line_no"
    )
    return Lake(spark, out_dir).table("logs/parsed").replace(parsed)


def compact_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: str = "INFO",
) -> DataFrame:
    """Merge the logs of all runs into one chronological text log, and return its entries numbered by ``position``.

    Entries below the level ``threshold``, unparseable lines and consecutive duplicates are dropped.
    Reading the part files in filename order gives the complete log.
    """
    entries = parse_valid_log_entries(read_table(spark, data_dir, "run_log")).filter(
        is_level_at_least(col("level"), threshold)
    )
    # Copy each line to the next line number; a line that matches a shifted copy is a consecutive duplicate.
    with_offsets = entries.withColumn("echo", explode(lit([0, 1])))
    line_groups = with_offsets.groupBy(
        "run_id",
        col("line_no").cast("bigint") + col("echo"),
        "logged_at",
        "level",
        "line",
    )
    deduplicated = line_groups.agg(
        F.max("line_no").alias("line_no"), F.max("echo").alias("echo")
    ).filter(col("echo") == 0)
    order = ["logged_at", "run_id", "line_no"]
    merged = with_global_row_number(
        deduplicated.select(*order, "level", "line"), order
    ).drop("logged_at")
    Lake(spark, out_dir).text("logs/compacted.log").replace(merged.orderBy("position"))
    return merged


def fetch_run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's duration, throughput, warning and error counts, and completion status from the log.

    A run lasts from its first "Fetch begins" entry to its last "Fetch ends"; values missing from the log are null.
    ``errors`` counts the entries of level ERROR and CRITICAL.
    """
    level = col("level")
    url_count = when(
        level == "INFO",
        whole_number(regexp_extract("message", _FETCH_START_PATTERN, 1)),
    )
    event = (
        when(url_count.isNotNull(), "begin")
        .when(is_fetch_end(), "end")
        .when(level == "WARNING", "warning")
        .when(is_level_at_least(level, "ERROR"), "error")
    )
    lines = parse_lines(read_table(spark, data_dir, "run_log")).withColumns(
        {"urls": url_count, "event": event}
    )
    # Null out the details of non-event lines, so they deduplicate to one row per run before the shuffle.
    event = col("event")
    details = when(event.isNotNull(), struct("line_no", "logged_at", "urls")).alias(
        "details"
    )
    runs = lines.select("run_id", event, details).distinct().groupBy("run_id")
    runs = runs.agg(
        F.min(when(event == "begin", col("details"))).alias("begin"),
        F.max(when(event == "end", col("details"))).alias("end"),
        count_if(event == "warning").alias("warnings"),
        count_if(event == "error").alias("errors"),
    )
    began_at = col("begin.logged_at")
    ended_at = col("end.logged_at")
    duration_seconds = elapsed(began_at, ended_at, timedelta(seconds=1))
    return runs.select(
        "run_id",
        began_at.alias("began_at"),
        ended_at.alias("ended_at"),
        "begin.urls",
        duration_seconds.alias("seconds"),
        when(duration_seconds > 0, col("begin.urls") / duration_seconds).alias(
            "urls_per_second"
        ),
        "warnings",
        "errors",
        ended_at.isNotNull().alias("finished"),
    )


def reconcile_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the URL count that each run logged for a feed with the count that the source returned.

    The run's last logged count is compared with the number of distinct URLs in its latest valid listing.
    ``verdict`` is match, mismatch, log_line_lost or listing_lost.
    """
    entries = parse_valid_log_entries(
        read_table(spark, data_dir, "run_log").filter(col("line").contains("] Listed "))
    )
    entries = entries.filter(col("level") == "INFO").select(
        "run_id",
        "line_no",
        whole_number(regexp_extract("message", _LISTED_PATTERN, 1)).alias("logged"),
        tail_segment(regexp_extract("message", _LISTED_PATTERN, 2)).alias("feed"),
    )
    logged_counts = (
        entries.dropna()
        .groupBy("run_id", "feed")
        .agg(max_by("logged", "line_no").alias("logged"))
    )

    listings = parse_valid_listings(read_table(spark, data_dir, "api_listings")).dropna(
        subset=["run_id", "feed"]
    )
    url_count = size(array_distinct(listed_urls())).cast("bigint")
    received_counts = listings.withColumn("urls", url_count).groupBy("run_id", "feed")
    received_counts = received_counts.agg(
        max_by("urls", struct(*LISTING_ORDER)).alias("received")
    )

    verdict = (
        when(col("logged").isNull(), "log_line_lost")
        .when(col("received").isNull(), "listing_lost")
        .when(col("logged") == col("received"), "match")
        .otherwise("mismatch")
    )
    return logged_counts.join(received_counts, ["run_id", "feed"], "full").withColumn(
        "verdict", verdict
    )
