"""Format and parse log lines of the form ``[dd-MM-yyyy HH:mm:ss: LEVEL] message``.

Timestamps are reformatted with string operations, because ``date_format`` applies the session time zone and
would shift times that fall in a daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    instr,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)

from starhatch.functions.basics import whole_number

# Log levels in ascending order of severity.
LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")

_LOG_PREFIX_PATTERN = r"\A\[\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d:\d\d: ([^\]]++)\] "


def format_line(timestamp: Column, level: Column, message: Column) -> Column:
    """Format a log line, truncating its ``timestamp_ntz`` value to whole seconds."""
    formatted_time = regexp_replace(
        timestamp.cast("string"),
        r"\A(\d+)-(\d\d)-(\d\d) (\d\d:\d\d:\d\d).*",
        "$3-$2-$1 $4",
    )
    return concat(lit("["), formatted_time, lit(": "), level, lit("] "), message)


def parse_log_timestamp(line: Column) -> Column:
    """Return a log line's timestamp, or null if the line is malformed or the date is invalid."""
    year = line.substr(8, 4)
    month = line.substr(5, 2)
    day = line.substr(2, 2)
    time_part = line.substr(12, 9)
    return when(
        line.rlike(_LOG_PREFIX_PATTERN),
        concat(concat_ws("-", year, month, day), time_part).try_cast("timestamp_ntz"),
    )


def parse_log_level(line: Column) -> Column:
    return regexp_extract(line, _LOG_PREFIX_PATTERN, 1)


def parse_log_message(line: Column) -> Column:
    return substr(line, instr(line, "]") + 2)


def first_number(message: Column) -> Column:
    """Parse the first digit sequence in a message, returning null if there is none or it is too long."""
    return whole_number(regexp_extract(message, "[0-9]+", 0))


def is_level_at_least(level: Column, threshold: str) -> Column:
    """Check whether a log level is recognized and at least as severe as the threshold."""
    return level.isin(*LEVELS[LEVELS.index(threshold) :])
