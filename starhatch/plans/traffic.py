"""Fetcher traffic metrics: request rate, retries and distinct URLs. None of these jobs reads response bodies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from starhatch.functions.basics import elapsed, time_bucket
from starhatch.operators.sequences import Ordered, first_after
from starhatch.sources.api import RESPONSE_ORDER
from starhatch.sources.tables import read_table

# Two workers at five requests per second each.
REQUESTS_PER_SECOND = 10

# 2^14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14

_MICROS_PER_SECOND = 1_000_000
_SLICE_MICROS = 10 * _MICROS_PER_SECOND


def _with_request_rate(request_counts: DataFrame) -> DataFrame:
    """Add ``load``: the sum of a run's ``requests`` over the one-second window ending at each ``fetched_at``.

    Each run is partitioned into ten-second buckets that also include the last second of the previous bucket.
    This keeps the sliding count exact while distributing a long run across many tasks.
    """
    micros = col("micros")
    window_end = col("micros") + _MICROS_PER_SECOND - 1
    primary_bucket = micros - micros % _SLICE_MICROS
    buckets = array_distinct(
        array(primary_bucket, window_end - window_end % _SLICE_MICROS)
    )
    request_counts = request_counts.withColumn(
        "micros", time_bucket(col("fetched_at"), timedelta(microseconds=1))
    )
    bucket_window = Window.partitionBy("run_id", "slice").orderBy("micros")

    # Subtract two running totals: Spark recomputes a sliding frame for every row, but sums a growing one incrementally.
    def running_total(offset: int) -> Column:
        return coalesce(
            F.sum("requests").over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    bucketed = request_counts.withColumn("slice", explode(buckets))
    return bucketed.withColumn(
        "load", running_total(0) - running_total(-_MICROS_PER_SECOND)
    ).filter(col("slice") == primary_bucket)


def audit_fetch_rate(
    spark: SparkSession, data_dir: str, ceiling: int = REQUESTS_PER_SECOND
) -> DataFrame:
    """Check each run against the source's rate limit of ``ceiling`` requests in any one-second window.

    A request's load is its run's request count over the trailing second. Returns one row per run with the peak
    load, when it was first reached, and the counts of over-limit and throttled (HTTP 429) requests.
    """
    responses = read_table(spark, data_dir, "api_responses").filter(
        col("run_id").isNotNull()
    )
    requests = responses.select(
        "response_id", "run_id", "fetched_at", "status"
    ).distinct()
    request_counts = requests.groupBy("run_id", "fetched_at").agg(
        count("*").alias("requests"), count_if(col("status") == 429).alias("throttled")
    )
    runs = _with_request_rate(request_counts).groupBy("run_id")
    return runs.agg(
        F.sum("requests").alias("requests"),
        F.max("load").alias("peak_load"),
        min_by("fetched_at", struct(-col("load"), "fetched_at")).alias("peak_at"),
        F.sum(when(col("load") > ceiling, col("requests")).otherwise(0)).alias(
            "over_limit"
        ),
        F.sum("throttled").alias("throttled"),
    )


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retry effectiveness: the number of recovered outages and the maximum recovery time.

    An outage is a series of consecutive non-200 responses for one URL across all runs, grouped by the next
    successful response. Returns one row per day and status, both taken from each outage's first failure.
    """
    responses = (
        read_table(spark, data_dir, "api_responses")
        .select("url", *RESPONSE_ORDER, "status")
        .distinct()
    )
    succeeded = col("status").eqNullSafe(200)
    timeline = Ordered.by_range(responses, ["url"], RESPONSE_ORDER)
    timeline = timeline.scan(
        recovery=first_after(when(succeeded, struct(*RESPONSE_ORDER)))
    ).rows
    outages = timeline.filter(~succeeded).groupBy("url", "recovery")
    outages = outages.agg(
        F.min(struct(*RESPONSE_ORDER, "status")).alias("first"),
        count("*").alias("failures"),
    )
    started_at = col("first.fetched_at")
    return outages.groupBy(
        to_date(started_at).alias("day"), col("first.status").alias("first_status")
    ).agg(
        count("*").alias("outages"),
        count("recovery").alias("recovered"),
        F.sum("failures").alias("failures"),
        F.max(
            elapsed(started_at, col("recovery.fetched_at"), timedelta(milliseconds=1))
        ).alias("max_recovery_ms"),
    )


def approx_rolling_fetch_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, rolling seven-day and cumulative counts of distinct URLs that returned HTTP 200.

    Each day is aggregated once into a HyperLogLog sketch, and longer windows union the daily sketches. The daily
    ``responses`` count is exact.
    """
    responses = read_table(spark, data_dir, "api_responses").filter(
        col("status") == 200
    )
    hashed_urls = responses.select(
        "response_id", to_date("fetched_at").alias("day"), xxhash64("url").alias("url")
    )
    daily = hashed_urls.distinct().groupBy("day")
    daily = daily.agg(
        count("*").alias("responses"),
        hll_sketch_agg("url", SKETCH_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    date_window = Window.orderBy(unix_date("day"))
    return daily.select(
        "day",
        "responses",
        hll_sketch_estimate("sketch").alias("urls_day"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(-6, 0))
        ).alias("urls_week"),
        hll_sketch_estimate(hll_union_agg("sketch").over(date_window)).alias(
            "urls_total"
        ),
    )
