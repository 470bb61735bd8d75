"""Detect and handle schema drift as the source adds keys, drops them or changes their types."""

import json
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    lit,
    posexplode,
    size,
    split,
    to_variant_object,
    transform,
)
from pyspark.sql.types import DataType

from starhatch.functions.jsonwalk import extract_nested_values, get_json_type
from starhatch.operators.copies import deduplicate_by_key
from starhatch.operators.frames import union_by_name, with_column_computed_once
from starhatch.operators.shapes import (
    Seen,
    InferredSchema,
    to_spark_type,
    parse_typed_fields,
    extract_rescued_data,
    widen_schema,
)
from starhatch.sinks.lake import Lake
from starhatch.sinks.tables import Table
from starhatch.sources.api import parse_valid_responses
from starhatch.sources.tables import read_table


def _deduplicate_valid_responses(responses: DataFrame) -> DataFrame:
    return parse_valid_responses(
        deduplicate_by_key(responses.filter(col("status") == 200), ["response_id"])
    )


def profile_response_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema of valid responses to show when the source adds a key, drops it or changes its type.

    Returns one row per route, path (e.g. ``moves[].move.url``) and JSON type, with the number of responses that
    contain it, its total occurrences, and when it was first and last seen.
    """

    def encode_type_and_path(value: Column) -> Column:
        return concat(get_json_type(value["part"]), lit(":"), value["path"])

    nested_values = extract_nested_values(
        col("body"),
        lambda path, key: concat_ws(".", path, key),
        lambda path, _: concat(path, lit("[]")),
    )
    responses = _deduplicate_valid_responses(
        read_table(spark, data_dir, "api_responses")
    )
    responses = with_column_computed_once(
        responses, "found", transform(nested_values, encode_type_and_path)
    )
    # Append each response's distinct values so one aggregation counts occurrences and responses without response_id.
    exploded_values = posexplode(concat("found", array_distinct("found"))).alias(
        "place", "value"
    )
    is_occurrence = col("place") < col("occurring")
    counts = responses.select(
        "route", "fetched_at", size("found").alias("occurring"), "found"
    )
    counts = counts.select("route", "fetched_at", "occurring", exploded_values).groupBy(
        "route", "value"
    )
    counts = counts.agg(
        count_if(~is_occurrence).alias("responses"),
        count_if(is_occurrence).alias("occurrences"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    type_and_path = split("value", ":", 2)
    return counts.select(
        "route",
        type_and_path[1].alias("path"),
        type_and_path[0].alias("kind"),
        *counts.columns[2:],
    )


def _get_latest_schema(schema_history: Table) -> tuple[int, InferredSchema]:
    """Return the latest version number and its schema, which covers all response bodies loaded so far."""
    version, schema_json = schema_history.read().orderBy(desc("version")).first() or (
        0,
        "{}",
    )
    return version, {
        path: Seen(*type_info) for path, type_info in json.loads(schema_json).items()
    }


def _append_typed(
    table: Table, schema_history: Table, responses: DataFrame, most_paths: int
) -> InferredSchema:
    """Widen the schema to fit the responses, append them as typed rows, and return the schema."""
    version, current_schema = _get_latest_schema(schema_history)
    valid_responses = _deduplicate_valid_responses(responses)
    body = col("body")
    schema = widen_schema(current_schema, valid_responses, body, most_paths)
    if schema != current_schema:
        version += 1
        history_entry = {"version": lit(version), "shape": lit(json.dumps(schema))}
        schema_history.append(
            table.spark.range(1, numPartitions=1).withColumns(history_entry)
        )
    parsed_columns = [
        parse_typed_fields(body, schema).alias("record"),
        extract_rescued_data(body, schema).alias("untyped"),
    ]
    tag = f"shape{version}-load{len(table.writes()) + 1}"
    table.append(
        valid_responses.select(
            "response_id", "run_id", "route", "url", "fetched_at", *parsed_columns
        ),
        tag,
    )
    return schema


def _read_with_widened_schema(table: Table, record_type: DataType) -> DataFrame:
    """Read all loads with the latest record type. Older loads are widened on read and never rewritten."""
    version_dfs = []
    for _, writes in groupby(
        table.writes(), key=lambda write: write.tag.partition("-")[0]
    ):
        version_df = table.load([write.path for write in writes])
        if version_df.schema["record"].dataType != record_type:
            version_df = version_df.withColumn(
                "record", to_variant_object("record").cast(record_type)
            )
        version_dfs.append(version_df)
    return union_by_name(version_dfs)


def evolve_typed_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    most_paths: int = 1000,
) -> DataFrame:
    """Append new valid responses in full, evolving the schema of the nested ``record`` column to fit them.

    New keys add fields, and dropped keys read as null. Integers that overflow or become fractional widen to decimal,
    or to string beyond 38 digits of precision; keys with mixed types also widen to string. Once ``most_paths`` paths
    are typed they remain typed, and additional keys are rescued into the ``untyped`` map as JSON strings keyed by path.
    ``typed/shapes`` records each schema version.
    """
    lake = Lake(spark, out_dir)
    table = lake.table("typed/responses")
    schema_history = lake.table("typed/shapes", "version int, shape string")
    new_responses = table.unseen(
        read_table(spark, data_dir, "api_responses"), ["response_id"]
    )
    schema = (
        _get_latest_schema(schema_history)[1]
        if new_responses is None
        else _append_typed(table, schema_history, new_responses, most_paths)
    )
    return _read_with_widened_schema(table, to_spark_type(schema))
