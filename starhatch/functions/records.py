"""Convert creature and generation records between fetched API JSON, landed JSON and typed columns.

The API references entities by URL, while landed records use ids. Both parse into the same typed columns, where
arrays preserve order, duplicates and nulls, and invalid ids or values become null.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    flatten,
    lit,
    struct,
    transform,
)

from starhatch.functions.basics import transform_or_empty, whole_number
from starhatch.functions.jsontext import to_json_with_nulls
from starhatch.functions.urls import url_id

CREATURE_COLUMNS = ("name", "species_id", "move_ids", "type_ids", "stats", "past_types")
GENERATION_COLUMNS = ("name", "species")

# Top-level keys to keep for each type of fetched record.
WANTED_KEYS = {
    "creature": ("id", "name", "moves", "species", "stats", "types", "past_types"),
    "generation": ("id", "name", "creature_species"),
}


class Field(NamedTuple):
    """A typed column definition: the DDL schema fragment it needs and the function that extracts its value."""

    shape: str
    read: Callable[[Column], Column]


def build_struct_schema(fields: Iterable[Field]) -> str:
    """Build a struct schema containing only the given fields, to avoid converting unused data."""
    return f"struct<{','.join(field.shape for field in fields)}>"


def _list_field(
    key: str, element_schema: str, parse_element: Callable[[Column], Column]
) -> Field:
    return Field(
        f"{key}:array<struct<{element_schema}>>",
        lambda record: transform_or_empty(record[key], parse_element),
    )


def _id_name_struct(entry_id: Column, name: Column) -> Column:
    return struct(entry_id.alias("id"), name.alias("name"))


def _stat_struct(stat_id: Column, name: Column, value: Column) -> Column:
    return struct(
        stat_id.alias("id"), name.alias("name"), whole_number(value).alias("base_stat")
    )


def _past_types_struct(generation_id: Column, type_ids: Column) -> Column:
    return struct(generation_id.alias("generation_id"), type_ids.alias("type_ids"))


def _extract_link_id(link: Column) -> Column:
    return url_id(link["url"])


def _extract_entry_id(entry: Column) -> Column:
    return whole_number(entry["id"])


_NAME_FIELD = Field("name:string", lambda record: record["name"])

FETCHED_FIELDS = {
    "body_id": Field("id:string", _extract_entry_id),
    "name": _NAME_FIELD,
    "species_id": Field(
        "species:struct<url:string>", lambda body: _extract_link_id(body["species"])
    ),
    "move_ids": _list_field(
        "moves",
        "move:struct<url:string>",
        lambda entry: _extract_link_id(entry["move"]),
    ),
    "type_ids": _list_field(
        "types",
        "type:struct<url:string>",
        lambda entry: _extract_link_id(entry["type"]),
    ),
    "stats": _list_field(
        "stats",
        "base_stat:string,stat:struct<name:string,url:string>",
        lambda entry: _stat_struct(
            _extract_link_id(entry["stat"]), entry["stat"]["name"], entry["base_stat"]
        ),
    ),
    "past_types": _list_field(
        "past_types",
        "generation:struct<url:string>,types:array<struct<type:struct<url:string>>>",
        lambda entry: _past_types_struct(
            _extract_link_id(entry["generation"]),
            transform_or_empty(entry["types"]["type"], _extract_link_id),
        ),
    ),
    "species": _list_field(
        "creature_species",
        "name:string,url:string",
        lambda entry: _id_name_struct(_extract_link_id(entry), entry["name"]),
    ),
}

LANDED_FIELDS = {
    "name": _NAME_FIELD,
    "species_id": Field(
        "species:struct<id:string>", lambda record: _extract_entry_id(record["species"])
    ),
    "move_ids": _list_field("moves", "id:string", _extract_entry_id),
    "type_ids": _list_field("types", "id:string", _extract_entry_id),
    "stats": _list_field(
        "stats",
        "id:string,name:string,base_stat:string",
        lambda entry: _stat_struct(
            _extract_entry_id(entry), entry["name"], entry["base_stat"]
        ),
    ),
    "past_types": _list_field(
        "past_types",
        "generation:struct<id:string>,types:array<struct<id:string>>",
        lambda entry: _past_types_struct(
            _extract_entry_id(entry["generation"]),
            transform_or_empty(entry["types"], _extract_entry_id),
        ),
    ),
    "species_entries": _list_field(
        "creature_species", "id:string,name:string", lambda entry: entry
    ),
}


def _id_struct(value: Column) -> Column:
    return struct(value.alias("id"))


def landed_creature(creature_id: Column) -> Column:
    """Serialize a row's typed creature columns to the landed JSON format."""

    def build_past_types_entry(entry: Column) -> Column:
        types = transform_or_empty(entry["type_ids"], _id_struct)
        return struct(
            _id_struct(entry["generation_id"]).alias("generation"), types.alias("types")
        )

    record = struct(
        creature_id.alias("id"),
        col("name"),
        _id_struct(col("species_id")).alias("species"),
        transform_or_empty(col("move_ids"), _id_struct).alias("moves"),
        transform_or_empty(col("type_ids"), _id_struct).alias("types"),
        col("stats"),
        transform_or_empty(col("past_types"), build_past_types_entry).alias(
            "past_types"
        ),
    )
    return to_json_with_nulls(record)


def landed_generation(generation_id: Column) -> Column:
    """Serialize a row's typed generation columns to the landed JSON format."""
    return to_json_with_nulls(
        struct(
            generation_id.alias("id"),
            col("name"),
            col("species").alias("creature_species"),
        )
    )


def stat_pairs(stats: Column) -> Column:
    """Return a record's distinct (``stat_id``, ``stat_value``) pairs, skipping null stat ids."""
    stats_with_id = F.filter(stats, lambda stat: stat["id"].isNotNull())
    return array_distinct(
        transform(
            stats_with_id,
            lambda stat: struct(
                stat["id"].alias("stat_id"), stat["base_stat"].alias("stat_value")
            ),
        )
    )


def past_type_pairs(past_types: Column) -> Column:
    """Return the distinct (``type_id``, ``generation_id``) pairs in a record's past types, skipping null type ids."""

    def build_pairs(entry: Column) -> Column:
        return transform(
            array_compact(entry["type_ids"]),
            lambda type_id: struct(
                type_id.alias("type_id"), entry["generation_id"].alias("generation_id")
            ),
        )

    return array_distinct(flatten(transform(past_types, build_pairs)))


def compute_rating(pairs: Column) -> Column:
    """Sum the non-null values in an array of stat pairs, returning null if there are none."""
    values = array_compact(pairs["stat_value"])
    return aggregate(
        values,
        lit(None).cast("bigint"),
        lambda total, value: coalesce(total + value, value),
    )
