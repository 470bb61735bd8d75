"""JSON parsing that is strict about syntax but tolerates schema mismatches.

``from_json`` is fast, but a single type mismatch also nulls the neighbouring values. In that case the JSON is split
into its members or elements, and each is parsed as a variant, whose cast nulls only the mismatched value.

Spark's parsers round long numbers and return strings and numbers as indistinguishable text. JSON is therefore
*tagged* before it is split: the string ``"a"`` becomes ``"|a"``, and the number ``1.50`` becomes ``"1.50|"``. The
first character of a tagged value identifies its type, and untagging restores its JSON representation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    map_contains_key,
    map_keys,
    octet_length,
    raise_error,
    regexp_replace,
    size,
    substr,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from starhatch.functions.basics import bind_once

# Schema for parsing an object when only its keys are needed.
KEYS_ONLY_SCHEMA = "map<string,struct<>>"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
STRING_TOKEN = rf'"{_STRING_BODY}"'
_KEY = rf"{STRING_TOKEN}\s*+:"
_NEXT_TO_TAG = rf'\G((?:[^"0-9-]++|{_KEY})*+)(?:"({_STRING_BODY})"|([0-9.eE+-]++))'
_NEXT_TAGGED = rf'\G((?:[^"]++|{_KEY})*+)(?:(")\|({_STRING_BODY}")|"([^"|]++)\|")'
_ZERO_FRACTION = r"\.0++(?![0-9eE])"
_UP_TO_ZERO_FRACTION = (
    rf'\G((?:[^".]++|{STRING_TOKEN}|(?!{_ZERO_FRACTION})\.)*+{_ZERO_FRACTION})'
)

_END_SENTINEL = "starhatch:end-of-text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# JSON up to this size cannot exceed the 128 MiB variant size limit.
_SAFE_VARIANT_BYTES = 16 << 20


def _parse_strict(text: Column, schema: str) -> Column:
    """Parse JSON into a single-element array, or null unless it is exactly one value that matches the schema.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped in
    an envelope and followed by a sentinel key, which must be the only other key in the parsed result.
    """
    envelope = concat(
        lit('{"members":{"value":'), text, lit(f',"{_END_SENTINEL}":null}}}}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        members = parsed["members"]
        is_valid = (
            parsed["misfit"].isNull()
            & (size(members) == 2)
            & map_contains_key(members, _END_SENTINEL)
        )
        return when(is_valid, array(members["value"]))

    return bind_once(
        from_json(
            envelope,
            f"members map<string,{schema}>, misfit string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def _parse_lenient(text: Column, schema: str) -> Column:
    """Parse valid JSON with the given schema, replacing values of the wrong type with null."""
    if schema == KEYS_ONLY_SCHEMA:
        return transform_values(
            _parts(text, "map<string,string>"),
            lambda _key, _value: lit(None).cast("struct<>"),
        )
    if schema.startswith("map<string,"):
        return transform_values(
            split_json_members(text),
            lambda _, part: _parse_lenient(part, schema[len("map<string,") : -1]),
        )
    if schema.startswith("array<"):
        return transform(
            element_texts(text),
            lambda part: _parse_lenient(part, schema[len("array<") : -1]),
        )
    # Add an exponent, because a variant would otherwise render 12.0 as an integer.
    with_exponents = when(
        text.contains(".0"), regexp_replace(text, _UP_TO_ZERO_FRACTION, "$1e0")
    ).otherwise(text)
    size_error = raise_error(
        "A JSON record with a value of the wrong kind is too large to be read"
    )
    variant = coalesce(
        try_parse_json(with_exponents),
        when(octet_length(text) > _SAFE_VARIANT_BYTES, size_error),
    )
    return try_variant_get(variant, "$", schema)


def parse_as(text: Column, schema: str) -> Column:
    """Parse JSON with the given schema. Malformed JSON, trailing content or the wrong top-level type yields null.

    Maps and arrays may be any size. A single record that has a type mismatch and exceeds the variant size limit
    raises an error.
    """
    fallback = when(is_json(text), array(_parse_lenient(text, schema)))
    return coalesce(_parse_strict(text, schema), fallback)[0]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value."""
    return _parse_strict(text, "string").isNotNull()


def object_keys(text: Column) -> Column:
    """Return the top-level keys of a JSON object, or null for any other input."""
    return map_keys(parse_as(text, KEYS_ONLY_SCHEMA))


def tag(text: Column) -> Column:
    """Add type tags to the numbers and strings in valid JSON, leaving keys unchanged."""
    return regexp_replace(text, _NEXT_TO_TAG, '$1"$3|$2"')


def untag(part: Column) -> Column:
    """Convert a value extracted from tagged JSON back to plain JSON text."""
    array_json = to_json(array(substr(part, lit(2))))
    return (
        when(part.isNull(), "null")
        .when(part.startswith("|"), btrim(array_json, lit("[]")))
        .when(part.endswith("|"), btrim(part, lit("|")))
        .otherwise(regexp_replace(part, _NEXT_TAGGED, "$1$2$3$4"))
    )


def _parts(text: Column, schema: str) -> Column:
    return when(
        text.rlike(r"\A\s*+\{" if schema.startswith("map") else r"\A\s*+\["),
        from_json(text, schema),
    )


def tagged_members(tagged_json: Column) -> Column:
    """Split a tagged JSON object into a map of tagged values. Any other value yields null."""
    return _parts(tagged_json, "map<string,string>")


def tagged_elements(tagged_json: Column) -> Column:
    """Split a tagged JSON array into its tagged elements. Any other value yields null."""
    return _parts(tagged_json, "array<string>")


def split_json_members(text: Column) -> Column:
    """Split a valid JSON object into a map of JSON strings, preserving values. Non-objects yield null."""
    return transform_values(tagged_members(tag(text)), lambda _, part: untag(part))


def element_texts(text: Column) -> Column:
    """Split a valid JSON array into one JSON string per element, preserving values. Non-arrays yield null."""
    return transform(tagged_elements(tag(text)), untag)


def parse_members(text: Column) -> Column:
    """Apply ``split_json_members`` to unvalidated text, returning null unless it is exactly one JSON object."""
    return when(is_json(text), split_json_members(text))


def format_json_member(key: Column, value_json: Column) -> Column:
    """Format a ``"key":value`` pair. The key must not need escaping, and the value must already be JSON."""
    return concat(lit('"'), key.cast("string"), lit('":'), value_json)


def format_json_object(members: Column) -> Column:
    """Build a JSON object from an array of ``"key":value`` strings."""
    return concat(lit("{"), array_join(members, ","), lit("}"))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a value to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
