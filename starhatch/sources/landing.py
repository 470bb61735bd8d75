"""Landing zone readers. Each input row is a whole file: ``file_id``, ``path``, ``modified_at`` and ``content``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    posexplode_outer,
    regexp_replace,
    substring_index,
    when,
)

from starhatch.functions.literal import json_lines_to_array, parse_file_documents
from starhatch.functions.urls import file_name
from starhatch.operators.copies import find_duplicate_keys
from starhatch.operators.frames import with_column_computed_once
from starhatch.operators.ranking import top_n_per_group
from starhatch.schemas import FEEDS

FILE_ORDER = ("modified_at", "file_id")

# Matches the path suffix of a part file that a landing job wrote to a feed's directory.
_FEED_PART_PATTERN = r"/[0-9]{8}-(?:full|part)-[^/]+/part-[^/]+\.txt\z"


def filter_feed_files(files: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Filter to files named exactly ``<feed>.json`` and add the ``feed`` column.

    Landing jobs write these as JSON Lines part files; each part is treated as a separate file.
    """
    name = file_name(regexp_replace("path", _FEED_PART_PATTERN, ""))
    content = col("content")
    feed_files = files.filter(name.isin([f"{feed}.json" for feed in feeds]))
    content = when(
        col("path").rlike(_FEED_PART_PATTERN), json_lines_to_array(content)
    ).otherwise(content)
    return feed_files.withColumns(
        {"feed": substring_index(name, ".", 1), "content": content}
    )


def current_writes(files: DataFrame) -> DataFrame:
    """Deduplicate files by path, keeping the latest version. Only rewritten or redelivered paths are shuffled."""
    duplicates_df, unique_df = find_duplicate_keys(files, ["path"]).split(files)
    latest_df = top_n_per_group(
        duplicates_df, [desc(column) for column in FILE_ORDER], 1, within=["path"]
    )
    return unique_df.unionByName(latest_df.drop("position"))


def explode_file_documents(files: DataFrame) -> DataFrame:
    """Explode each file into one row per document, with ``doc_index``, ``json_data`` and ``members``.

    A file with no documents yields one row with nulls in these columns. If the file is malformed (``broken``),
    that row also retains the raw ``content``.
    """
    parsed_df = with_column_computed_once(
        files, "_documents", parse_file_documents(col("content"))
    )
    is_malformed = col("_documents").isNull()
    passthrough_cols = [column for column in files.columns if column != "content"]
    df = parsed_df.withColumns(
        {"broken": is_malformed, "content": when(is_malformed, col("content"))}
    ).select(
        *passthrough_cols,
        "broken",
        "content",
        posexplode_outer("_documents").alias("doc_index", "_document"),
    )
    return df.select("*", "_document.*").drop("_document")
