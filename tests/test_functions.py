"""Tests for column expressions on individual values. All malformed inputs are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    repeat,
    size,
    struct,
    substring,
)

from starhatch.functions.basics import bind_once, whole_number
from starhatch.functions.jsontext import element_texts, is_json, parse_as, parse_members
from starhatch.functions.literal import (
    json_lines_to_array,
    literal_to_json,
    repair_json,
    parse_file_documents,
)
from starhatch.functions.loglines import (
    is_level_at_least,
    parse_log_level,
    parse_log_message,
    parse_log_timestamp,
    first_number,
    format_line,
)
from starhatch.functions.urls import (
    parent_folder,
    path_segment,
    get_int_query_param,
    route,
    tail_segment,
    url_id,
)
from tests.support import to_canonical_json, strict_json


def evaluate_column_function(spark, column_fn, texts):
    df = spark.range(1).select(
        explode(lit(list(texts)).cast("array<string>")).alias("text")
    )
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def assert_column_results(spark, column_fn, expected):
    assert (
        dict(zip(expected, evaluate_column_function(spark, column_fn, expected)))
        == expected
    )


def test_whole_number_accepts_only_ascii_digits(spark):
    invalid = [None, "", " 1", "1\n", "+1", "-1", "1.0", "1e2", "٣", "9" * 19]
    assert_column_results(
        spark,
        whole_number,
        {"0": 0, "007": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)},
    )


def test_extracts_url_components(spark):
    assert_column_results(
        spark,
        tail_segment,
        {"a/b/c": "b", "a/": "a", "/a": "", "a": None, "x/move/?limit=3": "move"},
    )
    assert_column_results(
        spark,
        url_id,
        {
            "x/move/12/": 12,
            "x/move/12": None,
            "x/12/?page=2": 12,
            "12/": 12,
            None: None,
        },
    )
    assert_column_results(
        spark,
        route,
        {
            "/v2/generation/v2/creature/": "creature",
            "/v2/generation/": "generation",
            "/v2/x/": None,
        },
    )
    assert_column_results(spark, parent_folder, {"a/b/c": "a/b", "/c": "", "c": ""})
    assert_column_results(
        spark,
        lambda path: path_segment(path, 2),
        {"lake://main/inbox": "main", "a/b": None},
    )


def test_get_int_query_param_returns_first_numeric_value(spark):
    expected = {
        "a?page=x&page=2&page=3": 2,
        "a?subpage=1": None,
        "a?page=4#top": 4,
        "a/page=5": None,
    }
    assert_column_results(spark, lambda url: get_int_query_param(url, "page"), expected)


def test_is_json_validates_entire_input(spark):
    valid = ["{}", ' {"a": [1]}\n', "[]", "null", "3", '"x"']
    invalid = [
        None,
        "",
        "{",
        "{}{}",
        "{} x",
        "{},{}",
        '{},"b":1',
        "{}}}",
        "{'a': 1}",
        "[1,]",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    assert_column_results(
        spark, is_json, {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    )


def test_schema_mismatch_nulls_only_the_mismatched_value(spark):
    expected = {
        '{"items": [{"id": 1}, {"id": 12.0}], "name": "a"}': ([("1",), ("12.0",)], "a"),
        '{"items": [7, {"id": 12.0}, [{"id": 2}]], "name": "1.0"}': (
            [None, ("12.0",), None],
            "1.0",
        ),
        '{"items": {"name": "inner"}, "name": "a"}': (None, "a"),
        '[{"name": "a"}]': None,
    }
    assert_column_results(
        spark,
        lambda text: parse_as(
            text, "struct<items:array<struct<id:string>>,name:string>"
        ),
        expected,
    )


def test_repair_json_classifies_input_format(spark):
    expected = {
        " \t\r\n": "blank",
        '{"a": "None"}': "json",
        "{'a': None}": "literal",
        '{"a": "it\\\'s"}': "literal",
        **dict.fromkeys(
            [
                None,
                "{'a': 'cut",
                "{'a': Nonesuch}",
                "{'a': 1} x",
                "{'a\": 1}",
                "{'a': nan}",
            ],
            "broken",
        ),
    }
    assert_column_results(spark, lambda text: repair_json(text)["form"], expected)


EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*"'\"\\\n\t ,:{}[]aNé\U0001f409", "None", "True", "\\'"])
).map("".join)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=3),
    max_leaves=6,
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(VALUES, min_size=25, max_size=25))
def test_repair_json_preserves_values(spark, values):
    texts = [*map(repr, values), *map(json.dumps, values)]
    repaired = evaluate_column_function(
        spark, lambda text: repair_json(text)["json_text"], texts
    )
    assert [to_canonical_json(strict_json(text)) for text in repaired] == [
        to_canonical_json(value) for value in values
    ] * 2


def test_parses_large_input_without_truncation(spark):
    value = {
        "name": 'it\'s "long"\\ ' * 50_000,
        "numbers": [1.0] * 50_000,
        "last": None,
    }
    (members,) = evaluate_column_function(
        spark, lambda text: parse_members(literal_to_json(text)), [repr(value)]
    )
    assert to_canonical_json(
        {key: strict_json(text) for key, text in members.items()}
    ) == to_canonical_json(value)


def test_splitting_json_preserves_raw_value_text(spark):
    values = [
        "1" * 40,
        "1e400",
        "-0.10",
        '"1|"',
        '"|[a]\\""',
        '""',
        "null",
        "true",
        '{"|":[1.0,"2|",{},null]}',
    ]
    assert_column_results(
        spark, element_texts, {f"[ {' , '.join(values)} ]": values, "{}": None}
    )
    assert_column_results(
        spark,
        parse_members,
        {
            '{"|a": 1.50, "": "x"}': {"|a": "1.50", "": '"x"'},
            '{"a": 01}': None,
            "[]": None,
        },
    )


def test_schema_mismatch_is_isolated_in_document_exceeding_variant_size_limit(spark):
    def build_large_json(prefix):
        entry_suffix = concat(
            lit('":{"name":"'), repeat(substring(prefix, 3, 1), 9_500_000), lit('"}')
        )
        return concat(
            prefix,
            *(concat(lit(f',"{i}'), entry_suffix) for i in range(1, 16)),
            lit("}"),
        )

    def make_map_size_fn(value_schema):
        return lambda prefix: bind_once(
            build_large_json(prefix),
            lambda text: size(parse_as(text, f"map<string,{value_schema}>")),
        )

    assert_column_results(
        spark,
        make_map_size_fn("struct<moves:array<string>>"),
        {'{"0":{"moves":"text"}': 16},
    )


def test_parse_file_documents_counts_members_per_document(spark):
    expected = {
        "": [0],
        "{'1': None}": [1],
        "[{}, {'a': 1, 'b': []}]": [0, 2],
        "[]": [],
        "[{}, 1]": None,
        "7": None,
    }
    assert_column_results(
        spark, lambda text: parse_file_documents(text)["members"], expected
    )
    expected = {'{"1": null}\n{}\n': [1, 0], "{}\n{": None}
    assert_column_results(
        spark,
        lambda text: parse_file_documents(json_lines_to_array(text))["members"],
        expected,
    )


@pytest.mark.parametrize(
    "moment", ["2024-03-10 02:30:59.999999", "2024-12-31 23:00:00"]
)
def test_log_line_round_trip(spark, moment):
    def format_and_parse(text):
        line = format_line(
            text.cast("timestamp_ntz"), lit("INFO"), lit("took [12] of 13")
        )
        return struct(
            line,
            parse_log_timestamp(line),
            parse_log_level(line),
            first_number(parse_log_message(line)),
        )

    expected_timestamp = datetime.fromisoformat(moment[:19])
    expected_line = f"[{expected_timestamp:%d-%m-%Y %H:%M:%S}: INFO] took [12] of 13"
    assert_column_results(
        spark,
        format_and_parse,
        {moment: (expected_line, expected_timestamp, "INFO", 12)},
    )


def test_log_level_threshold(spark):
    expected = {
        "INFO": False,
        "WARNING": True,
        "CRITICAL": True,
        "error": False,
        "NOTICE": False,
    }
    assert_column_results(
        spark, lambda level: is_level_at_least(level, "WARNING"), expected
    )
