"""Schema inference and evolution for JSON columns.

An inferred schema maps each typed path to the type observed there. A path is a sequence of segments, ``["key"]``
for an object field and ``[]`` for an array element, so keys are never ambiguous.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    format_string,
    from_json,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starhatch.functions.jsontext import STRING_TOKEN, untag
from starhatch.functions.jsonwalk import extract_nested_values, get_json_type
from starhatch.operators.frames import distinct_names

# Parquet does not support empty structs, so an object that was always empty gets this null field.
PLACEHOLDER_FIELD = "_empty"

_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38
_PATH_SEGMENT_PATTERN = re.compile(rf"\[(?:{STRING_TOKEN})?\]")
_NUMBER_PATTERN = r"\A-?0*([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?"
_EXCEEDS_DOUBLE_PATTERN = r"-?(?:[0-9.]{17}|[0-9.]++[eE][+-]?[0-9]{3})[0-9.eE+-]*+"
_LONG_NUMBER_PREFIX_PATTERN = rf'\G((?:[^"0-9-]++|{STRING_TOKEN}|-?[0-9]++(?![.eE])|(?!{_EXCEEDS_DOUBLE_PATTERN})[0-9.eE+-]++)*+)'


class Seen(NamedTuple):
    """The JSON type observed at a path and, for numbers, the maximum digits before and after the decimal point."""

    kind: str = "null"
    digits: int = 0
    scale: int = 0

    def widened(self, other: "Seen") -> "Seen":
        kinds = {self.kind, other.kind} - {"null"} or {"null"}
        kind = kinds.pop() if len(kinds) == 1 else "string"
        return Seen(kind, max(self.digits, other.digits), max(self.scale, other.scale))


InferredSchema = dict[str, Seen]


def widen_schema(
    base_schema: InferredSchema, df: DataFrame, json_col: Column, max_paths: int
) -> InferredSchema:
    """Widen a schema to fit the given JSON objects, keeping existing paths and adding new ones up to ``max_paths``.

    New paths are prioritized shallowest first, then by frequency. Spark counts all paths, but only a bounded
    number are collected to the driver.
    """
    values = df.select(
        inline(
            extract_nested_values(
                json_col, _append_path_key, lambda path, _: concat(path, lit("[]"))
            )
        )
    )
    kind = col("kind")
    number_text = when(col("kind") == "number", col("part"))
    integer_part, fractional_part, exponent = (
        regexp_extract(number_text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    shift = when(exponent == "", 0).otherwise(
        coalesce(exponent.try_cast("smallint"), lit(_DECIMAL_DIGITS + 1))
    )
    # Use kind as a grouping key, since aggregating a string column would make each task sort all its values.
    type_stats = values.withColumn("kind", get_json_type(col("part"))).groupBy(
        "path", "kind"
    )
    type_stats = type_stats.agg(
        greatest(F.max(length(integer_part) + shift), lit(0)).alias("digits"),
        greatest(F.max(length(fractional_part) - shift), lit(0)).alias("scale"),
        count("*").alias("values"),
    )
    kinds = nullif(kind, lit("null"))
    path_stats = type_stats.groupBy("path").agg(
        when(F.min(kinds) != F.max(kinds), "string")
        .otherwise(coalesce(F.min(kinds), lit("null")))
        .alias("kind"),
        F.max("digits").alias("digits"),
        F.max("scale").alias("scale"),
        F.sum("values").alias("values"),
    )
    order_by = [
        col("path").isin(*base_schema).desc(),
        regexp_count("path", lit(_PATH_SEGMENT_PATTERN.pattern)),
        desc("values"),
        "path",
    ]
    schema = dict(base_schema)
    for path, *observed, _ in (
        path_stats.orderBy(*order_by).limit(max(max_paths, len(base_schema))).collect()
    ):
        if path in schema or (
            len(schema) < max_paths and _has_typed_parent(schema, path)
        ):
            schema[path] = schema.get(path, Seen()).widened(Seen(*observed))
    return {
        path: schema[path]
        for path in [*base_schema, *sorted(schema.keys() - base_schema.keys())]
    }


def to_spark_type(
    schema: InferredSchema, rename: Callable[[list[str]], list[str]] = distinct_names
) -> DataType:
    """Convert an inferred schema to a Spark type, preserving field order.

    By default, field names are disambiguated so that they do not collide in Parquet.
    """
    fields = defaultdict(dict)
    for path in schema:
        parent, segment = _split_path(path)
        fields[parent].update(dict.fromkeys(json.loads(segment), path))

    def resolve_type(path: str, observed: Seen) -> DataType:
        if observed.kind == "object":
            types = [
                resolve_type(child_path, schema[child_path])
                for child_path in fields[path].values()
            ]
            return StructType(
                list(
                    map(
                        StructField,
                        rename(list(fields[path])) or [PLACEHOLDER_FIELD],
                        types or [StringType()],
                    )
                )
            )
        if observed.kind == "array":
            return ArrayType(resolve_type(f"{path}[]", schema.get(f"{path}[]", Seen())))
        if (
            observed.kind == "number"
            and observed.digits + observed.scale <= _DECIMAL_DIGITS
        ):
            fits_bigint = not observed.scale and observed.digits <= _BIGINT_DIGITS
            return (
                LongType()
                if fits_bigint
                else DecimalType(_DECIMAL_DIGITS, observed.scale)
            )
        return BooleanType() if observed.kind == "boolean" else StringType()

    return resolve_type("", Seen("object"))


def parse_typed_fields(json_col: Column, schema: InferredSchema) -> Column:
    """Parse JSON objects into the type returned by ``to_spark_type``.

    Decimals that would lose precision as doubles are quoted before parsing.
    """
    quoted_json = regexp_replace(
        json_col, f"{_LONG_NUMBER_PREFIX_PATTERN}({_EXCEEDS_DOUBLE_PATTERN})", '$1"$2"'
    )
    return from_json(quoted_json, to_spark_type(schema, rename=list)).cast(
        to_spark_type(schema)
    )


def extract_rescued_data(json_col: Column, schema: InferredSchema) -> Column:
    """Return the values that ``parse_typed_fields`` has no field for, as a map from path to JSON text.

    Array segments in these paths include the element index, such as ``[0]``.
    """

    def strip_array_indices(path: Column) -> Column:
        return regexp_replace(path, f"({STRING_TOKEN})|[0-9]+", "$1")

    def append_array_index(path: Column, index: Column) -> Column:
        return format_string("%s[%d]", path, index)

    container_paths = [
        path
        for path, observed in schema.items()
        if observed.kind in ("object", "array")
    ]
    values = extract_nested_values(
        json_col,
        _append_path_key,
        append_array_index,
        lambda path: strip_array_indices(path).isin(*container_paths),
    )
    rescued = F.filter(
        values, lambda value: ~strip_array_indices(value["path"]).isin(*schema)
    )
    return transform_values(
        map_from_entries(rescued), lambda _, fragment: untag(fragment)
    )


def _append_path_key(path: Column, key: Column) -> Column:
    return concat_ws("", path, to_json(array(key)))


def _split_path(path: str) -> tuple[str, str]:
    segment = _PATH_SEGMENT_PATTERN.findall(path)[-1]
    return path.removesuffix(segment), segment


def _has_typed_parent(schema: InferredSchema, path: str) -> bool:
    """Check whether the path's parent is the root or has the matching object or array type in the schema."""
    parent, segment = _split_path(path)
    return not parent or schema.get(parent, Seen()).kind == (
        "array" if segment == "[]" else "object"
    )
