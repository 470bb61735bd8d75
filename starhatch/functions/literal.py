"""Parse landed files that contain JSON or Python literals.

A Python literal is the ``repr`` of a dictionary: strings may be single-quoted, and ``None``, ``True`` and
``False`` replace the JSON keywords. A naive search and replace of quotes and keywords would corrupt names, so
the text is tokenized and string values are preserved.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from starhatch.functions.basics import bind_once
from starhatch.functions.jsontext import (
    KEYS_ONLY_SCHEMA,
    STRING_TOKEN,
    element_texts,
    is_json,
    parse_as,
)

_ANY_STRING = rf"{STRING_TOKEN}|'(?:[^'\\]++|\\.)*+'"
# Matches a span in which every quote is a string delimiter. Most files consist of only a few such spans.
_PLAIN_STRETCH = r"""(?:[^'"NTF]++|'[^'"\\]*+'|"[^'"\\]*+")++"""
_TOKEN = rf"(?s){_PLAIN_STRETCH}|{_ANY_STRING}|None|True|False|."


def _to_double_quoted(string: Column) -> Column:
    inner = string.substr(lit(2), length(string) - 2)
    unescaped_apostrophes = regexp_replace(inner, r"\\(')|(\\.)", "$1$2")
    escaped_quotes = regexp_replace(
        unescaped_apostrophes, r'\G((?:[^"\\]++|\\.)*+)"', r'$1\\"'
    )
    return concat(lit('"'), escaped_quotes, lit('"'))


def _token_as_json(token: Column) -> Column:
    is_unmatched_quote = token.isin("'", '"')
    return (
        when(token == "None", "null")
        .when(token.isin("True", "False"), lower(token))
        .when(is_unmatched_quote, "?")
        .when(token.rlike(rf"(?s)\A(?:{_ANY_STRING})\z"), _to_double_quoted(token))
        .otherwise(replace(token, lit("'"), lit('"')))
    )


def literal_to_json(text: Column) -> Column:
    """Convert a Python literal to JSON. Valid JSON is unchanged, and malformed input remains malformed."""
    return array_join(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), _token_as_json), ""
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces, tabs and line breaks."""
    return text.rlike(r"\A[ \t\r\n]*+\z")


def repair_json(content: Column) -> Column:
    """Return a struct of the detected ``form`` (blank, json, literal or broken) and the content as ``json_text``."""

    def make_result(form: str, text: Column) -> Column:
        return struct(lit(form).alias("form"), text.alias("json_text"))

    def classify_converted(text: Column) -> Column:
        return when(is_json(text), make_result("literal", text)).otherwise(
            make_result("broken", lit(None))
        )

    return (
        when(is_blank(content), make_result("blank", lit("{}")))
        .when(is_json(content), make_result("json", content))
        .otherwise(bind_once(literal_to_json(content), classify_converted))
    )


def _document(text: Column, members: Column) -> Column:
    return struct(
        text.alias("json_data"), size(members).cast("bigint").alias("members")
    )


def _split_json_documents(text: Column) -> Column:
    def wrap_object(members: Column) -> Column:
        return when(members.isNotNull(), array(_document(text, members)))

    def split_array(elements: Column) -> Column:
        all_objects = forall(elements, lambda element: element.isNotNull())
        return when(all_objects, zip_with(element_texts(text), elements, _document))

    array_documents = bind_once(
        parse_as(text, f"array<{KEYS_ONLY_SCHEMA}>"), split_array
    )
    return when(text.rlike(r"\A\s*+\["), array_documents).otherwise(
        bind_once(parse_as(text, KEYS_ONLY_SCHEMA), wrap_object)
    )


def parse_file_documents(content: Column) -> Column:
    """Parse a file into documents, each with its ``json_data`` and ``members`` count. Malformed files yield null.

    An object yields one document, a top-level array of objects yields one per element, and a blank file yields
    one empty document.
    """
    return bind_once(
        when(is_blank(content), "{}").otherwise(literal_to_json(content)),
        _split_json_documents,
    )


def json_lines_to_array(content: Column) -> Column:
    """Convert JSON Lines text to a single JSON array."""
    return concat(
        lit("["), replace(btrim(content, lit("\n")), lit("\n"), lit(",")), lit("]")
    )
