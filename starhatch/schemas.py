"""Schema definitions for the input tables, star schema tables and marts."""

from typing import NamedTuple

RECORD_FEEDS = ("creature", "generation")
NAME_FEEDS = ("type", "move")
FEEDS = RECORD_FEEDS + NAME_FEEDS

DIMENSIONS = ("creature", "species", "generation", "type", "move", "stat")

FACT_COLUMNS = (
    "creature_id",
    "species_id",
    "generation_id",
    "move_id",
    "type_id",
    "past_type_id",
    "past_types_generation_id",
    "stat_id",
    "stat_value",
)

# The fact table columns that reference each dimension.
FOREIGN_KEYS = {
    "creature": ("creature_id",),
    "species": ("species_id",),
    "generation": ("generation_id", "past_types_generation_id"),
    "type": ("type_id", "past_type_id"),
    "move": ("move_id",),
    "stat": ("stat_id",),
}

# Columns of each bridge table: the owner key, the member key and an optional attribute.
BRIDGES = {
    "species": ("creature_id", "species_id"),
    "generation": ("species_id", "generation_id"),
    "move": ("creature_id", "move_id"),
    "type": ("creature_id", "type_id"),
    "past_type": ("creature_id", "past_type_id", "past_types_generation_id"),
    "stat": ("creature_id", "stat_id", "stat_value"),
}


def _bigint_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} bigint" for column in columns)


_RESPONSE_FIELDS = (
    "run_id bigint, url string, fetched_at timestamp_ntz, status int, body string"
)

INPUT_TABLE_SCHEMAS = {
    "api_listings": f"listing_id bigint, {_RESPONSE_FIELDS}",
    "api_responses": f"response_id bigint, {_RESPONSE_FIELDS}",
    "later_responses": f"response_id bigint, {_RESPONSE_FIELDS}",
    "run_log": "run_id bigint, line_no int, line string",
    "landing_files": "file_id bigint, path string, modified_at timestamp_ntz, content string",
    "staged_documents": "document_id bigint, feed string, json_data string, copied_at timestamp_ntz, copied_by string",
    "fact_table": _bigint_schema(FACT_COLUMNS),
    **{f"dim_{name}": f"{name}_id bigint, {name}_name string" for name in DIMENSIONS},
}

STAR_TABLE_SCHEMAS = {
    "fact_table": INPUT_TABLE_SCHEMAS["fact_table"],
    **{f"dim_{name}": INPUT_TABLE_SCHEMAS[f"dim_{name}"] for name in DIMENSIONS},
    **{f"bridge_{name}": _bigint_schema(columns) for name, columns in BRIDGES.items()},
}

STAGING_SCHEMA = (
    "file_id bigint, doc_index int, feed string, members bigint, json_data string, "
    "copied_at timestamp_ntz, copied_by string, path string, modified_at timestamp_ntz, broken boolean, content string"
)

# The streaming fact table stores all of a creature's facts in a single row.
STREAMING_FACT_SCHEMA = (
    "creature_id bigint, species_id bigint, move_ids array<bigint>, type_ids array<bigint>, "
    "stats array<struct<id:bigint,name:string,base_stat:bigint>>, "
    "past_types array<struct<generation_id:bigint,type_ids:array<bigint>>>"
)


class MartSpec(NamedTuple):
    """A mart's schema (``None`` if its columns depend on the data) and its sort order for display."""

    schema: str | None
    order: str


_POPULARITY_FIELDS = "creature_count bigint, next_diff bigint, prev_diff bigint"

MARTS = {
    "type_popularity": MartSpec(
        f"type_name string, {_POPULARITY_FIELDS}",
        "creature_count DESC, type_name NULLS LAST",
    ),
    "move_popularity": MartSpec(
        f"move_id bigint, move_name string, {_POPULARITY_FIELDS}",
        "creature_count DESC, move_id NULLS LAST",
    ),
    "creature_rating": MartSpec(
        "creature_id bigint, creature_name string, rating bigint",
        "rating DESC NULLS FIRST, creature_id NULLS LAST",
    ),
    "type_generation_matrix": MartSpec(None, "type_name NULLS LAST"),
    "live_type_generation_matrix": MartSpec(None, "type_name NULLS LAST"),
    **{
        f"live_{name}_popularity": MartSpec(
            f"{name}_id bigint, {name}_name string, {_POPULARITY_FIELDS}",
            f"creature_count DESC, {name}_id NULLS LAST",
        )
        for name in NAME_FEEDS
    },
}
