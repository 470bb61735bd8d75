"""General-purpose helpers for building column expressions."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    convert_timezone,
    lit,
    localtimestamp,
    sha2,
    sort_array,
    transform,
    unhex,
    when,
)

# Limit integers to 18 digits so that they always fit in a bigint.
DIGITS = "[0-9]{1,18}"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def whole_number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Anything else, including signs, spaces and decimals, yields null."""
    return when(text.rlike(rf"\A{DIGITS}\z"), text.cast("bigint"))


def is_bad_number(text: Column) -> Column:
    """Check whether a value is non-null and cannot be parsed by ``whole_number``."""
    return text.isNotNull() & whole_number(text).isNull()


def transform_or_empty(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply a function to each array element, treating a null array as empty."""
    return coalesce(transform(items, lambda item: func(item)), array())


def sorted_distinct_ids(ids: Column) -> Column:
    """Return an array's distinct non-null ids in ascending order."""
    return sort_array(array_distinct(array_compact(ids)))


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Count the whole time units between two ``timestamp_ntz`` values, regardless of the session time zone."""
    return call_function("div", end - start, lit(unit))


def calendar_start() -> Column:
    return lit("0001-01-01").cast("timestamp_ntz")


def time_bucket(timestamp: Column, unit: timedelta) -> Column:
    """Return the bucket index of a ``timestamp_ntz`` value, counted in whole units since 0001-01-01."""
    return elapsed(calendar_start(), timestamp, unit)


def utc_now() -> Column:
    """Return the query start time as a UTC ``timestamp_ntz``, the convention for all table timestamps."""
    return convert_timezone(None, lit("UTC"), localtimestamp())


def fingerprint(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest to use as a grouping key in place of a long string."""
    return unhex(sha2(text, 256))
