"""Flatten staged documents into records and entries.

The input is any DataFrame with ``feed`` and ``json_data``. Its lineage columns, which record a document's source
and timestamp, are passed through to every output row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, posexplode, try_element_at, when

from starhatch.functions.basics import whole_number
from starhatch.functions.jsontext import parse_as, parse_members
from starhatch.functions.records import LANDED_FIELDS, build_struct_schema
from starhatch.operators.keyed import get_latest_records
from starhatch.schemas import NAME_FEEDS

DOCUMENT_ORDER = ("copied_at", "document_id")


def members(documents: DataFrame, feed: str, schema: str | None = None) -> DataFrame:
    """Explode a feed's keyed documents into one row per JSON member: ``record_key``, ``<feed>_id`` and ``record``.

    The record is parsed with ``schema`` if given, and otherwise kept as raw JSON text. The ID comes from the key,
    regardless of any ID inside the record. Non-integer keys get the ``reason`` bad_key. Documents that are not
    JSON objects produce no rows.
    """
    json_text = col("json_data")
    record_map = (
        parse_as(json_text, f"map<string,{schema}>")
        if schema
        else parse_members(json_text)
    )
    lineage_cols = [
        column
        for column in documents.columns
        if column not in ("feed", "json_data", "copied_by")
    ]
    df = documents.filter(col("feed") == feed).select(
        *lineage_cols, explode(record_map).alias("record_key", "record")
    )
    record_id = whole_number(col("record_key"))
    return df.withColumns(
        {f"{feed}_id": record_id, "reason": when(record_id.isNull(), "bad_key")}
    )


def typed_members(documents: DataFrame, feed: str, columns: Sequence[str]) -> DataFrame:
    """Return ``members`` with ``record`` replaced by the requested typed columns."""
    df = members(
        documents, feed, build_struct_schema(LANDED_FIELDS[name] for name in columns)
    )
    return df.withColumns(
        {name: LANDED_FIELDS[name].read(col("record")) for name in columns}
    ).drop("record")


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the members or entries that passed validation."""
    return df.filter(col("reason").isNull()).drop("reason", "record_key", "raw_id")


def rejected(df: DataFrame) -> DataFrame:
    """Return the members or entries that have a rejection ``reason``."""
    return df.filter(col("reason").isNotNull())


def parse_creature_records(documents: DataFrame, *columns: str) -> DataFrame:
    """Parse every staged version of every creature into the requested typed columns."""
    return filter_valid(typed_members(documents, "creature", columns))


def get_latest_creatures(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently staged record for each creature."""
    return get_latest_records(
        parse_creature_records(documents, *columns), ["creature_id"], DOCUMENT_ORDER
    )


def _entries(parent_df: DataFrame, entries: Column) -> DataFrame:
    df = parent_df.select("*", posexplode(entries).alias("entry_pos", "_entry"))
    raw_id = col("_entry.id")
    columns = {
        "raw_id": raw_id,
        "id": whole_number(raw_id),
        "name": col("_entry.name"),
        "reason": when(whole_number(raw_id).isNull(), "bad_id"),
    }
    return df.withColumns(columns).drop("_entry")


def listing_entries(
    documents: DataFrame, feeds: Sequence[str] = NAME_FEEDS
) -> DataFrame:
    """Explode type and move documents into one row per entry, with ``id`` and ``name`` or the ``reason`` bad_id."""
    entries_by_feed = parse_as(
        col("json_data"), "map<string,array<struct<id:string,name:string>>>"
    )
    df = _entries(
        documents.filter(col("feed").isin(*feeds)),
        try_element_at(entries_by_feed, col("feed")),
    )
    return df.drop("json_data", "copied_by")


def generation_members(documents: DataFrame) -> DataFrame:
    """Return the members of the generation documents, with ``name`` and ``species_entries``."""
    return typed_members(documents, "generation", ["name", "species_entries"])


def species_entries(generations: DataFrame) -> DataFrame:
    """Explode valid generation members into one row per species, with the same entry columns as ``listing_entries``."""
    return _entries(filter_valid(generations), col("species_entries")).drop(
        "species_entries"
    )


def extract_species_links(generations: DataFrame) -> DataFrame:
    """Return distinct (``species_id``, ``generation_id``) pairs from all generation records, including old versions."""
    return (
        filter_valid(species_entries(generations))
        .select(col("id").alias("species_id"), "generation_id")
        .distinct()
    )
