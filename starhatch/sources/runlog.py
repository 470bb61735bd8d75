"""Parse the fetcher's text log into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from starhatch.functions.loglines import (
    parse_log_level,
    parse_log_message,
    parse_log_timestamp,
)
from starhatch.operators.frames import with_column_computed_once


def parse_lines(log_df: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``level`` and ``message``. A malformed line gets only ``message``, set to the raw line."""
    line = col("line")
    is_entry = col("logged_at").isNotNull()
    return with_column_computed_once(
        log_df, "logged_at", parse_log_timestamp(line)
    ).withColumns(
        {
            "level": when(is_entry, parse_log_level(line)),
            "message": when(is_entry, parse_log_message(line)).otherwise(line),
        }
    )


def parse_valid_log_entries(log_df: DataFrame) -> DataFrame:
    """Parse the log and keep only well-formed lines."""
    return parse_lines(log_df).filter(col("logged_at").isNotNull())


def is_fetch_end() -> Column:
    """Return whether a parsed entry reports that its run completed normally."""
    return (col("level") == "INFO") & col("message").startswith("Fetch ends")
