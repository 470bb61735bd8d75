"""Column expressions for parsing API URLs and landing paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    left,
    length,
    regexp_extract,
    split,
    substring_index,
    when,
)

from starhatch.functions.basics import DIGITS, whole_number

# Endpoint for each record type. If a URL matches several, the first one listed takes precedence.
ENDPOINTS = {"creature": "/v2/creature/", "generation": "/v2/generation/"}


def tail_segment(url: Column) -> Column:
    """Return the second-to-last segment (a list's feed name or a record's id), or null if the URL has no ``/``."""
    return when(
        url.contains("/"), substring_index(substring_index(url, "/", -2), "/", 1)
    )


def url_id(url: Column) -> Column:
    """Extract the id from a URL like ``.../move/12/``, or null if that segment is not a whole number."""
    return whole_number(tail_segment(url))


def route(url: Column) -> Column:
    """Return the record type that a URL requests, or null for unrecognized endpoints."""
    return coalesce(
        *(
            when(url.contains(endpoint), record_type)
            for record_type, endpoint in ENDPOINTS.items()
        )
    )


def strip_query_string(url: Column) -> Column:
    return substring_index(url, "?", 1)


def get_int_query_param(url: Column, parameter: str) -> Column:
    """Return the first whole-number value of a query parameter, or null if there is none."""
    return whole_number(
        regexp_extract(url, rf"\?(?:[^#]*?&)??{parameter}=({DIGITS})(?:[&#]|\z)", 1)
    )


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path before its last ``/``, or an empty string if it has none."""
    return left(path, length(path) - length(file_name(path)) - 1)


def path_segment(path: Column, index: int) -> Column:
    """Return the path segment at a zero-based index, or null if the index is out of range."""
    return get(split(path, "/"), index)
