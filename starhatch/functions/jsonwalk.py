"""Extract values at any depth from a JSON object with an unknown schema."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    lit,
    map_entries,
    regexp_count,
    size,
    struct,
    transform,
    when,
)

from starhatch.functions.jsontext import tag, tagged_elements, tagged_members

# Appends an object key or an array index to a path.
Step = Callable[[Column, Column], Column]

_VALUES_SCHEMA = "array<struct<path:string,part:string>>"


def extract_nested_values(
    text: Column,
    append_key: Step,
    append_index: Step,
    should_descend: Callable[[Column], Column] = lambda path: lit(True),
) -> Column:
    """Return the ``path`` and tagged value (``part``) of each value nested in valid JSON. The root's path is null.

    The traversal is breadth-first and only expands nested objects and arrays whose path passes ``should_descend``.
    """

    def make_node(path: Column, part: Column) -> Column:
        return struct(path.alias("path"), part.alias("part"))

    def get_children(parent: Column) -> Column:
        path, part = parent["path"], parent["part"]
        members = transform(
            map_entries(tagged_members(part)),
            lambda entry: make_node(append_key(path, entry["key"]), entry["value"]),
        )
        elements = transform(
            tagged_elements(part),
            lambda element, index: make_node(append_index(path, index), element),
        )
        return coalesce(members, elements)

    def is_expandable(node: Column) -> Column:
        return get_json_type(node["part"]).isin("object", "array") & (
            node["path"].isNull() | should_descend(node["path"])
        )

    def expand_level(levels: Column, _: Column) -> Column:
        next_level = flatten(
            transform(F.filter(levels[0], is_expandable), get_children)
        ).cast(_VALUES_SCHEMA)
        return when(size(levels[0]) == 0, levels).otherwise(
            concat(array(next_level), levels)
        )

    # The number of opening brackets is an upper bound on the nesting depth.
    iterations = array_repeat(lit(0), regexp_count(text, lit(r"[\[{]")))
    root = array(array(make_node(lit(None), tag(text)))).cast(
        f"array<{_VALUES_SCHEMA}>"
    )
    return F.filter(
        flatten(aggregate(iterations, root, expand_level)),
        lambda node: node["path"].isNotNull(),
    )


def get_json_type(part: Column) -> Column:
    """Return the JSON type of a tagged value: object, array, string, number, boolean or null."""
    type_by_prefix = {
        "{": "object",
        "[": "array",
        "|": "string",
        "t": "boolean",
        "f": "boolean",
    }
    json_type = when(part.isNull(), "null")
    for prefix, type_name in type_by_prefix.items():
        json_type = json_type.when(part.startswith(prefix), type_name)
    return json_type.otherwise("number")
