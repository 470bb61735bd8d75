"""Data quality audits for unenforced constraints: primary keys, referential integrity, completeness and casts."""

from datetime import timedelta
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    array_union,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    lit,
    map_from_arrays,
    map_keys,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
)

from starhatch.functions.basics import (
    transform_or_empty,
    elapsed,
    fingerprint,
    sorted_distinct_ids,
    is_bad_number,
)
from starhatch.functions.jsontext import split_json_members, parse_as
from starhatch.functions.records import (
    CREATURE_COLUMNS,
    LANDED_FIELDS,
    WANTED_KEYS,
    build_struct_schema,
)
from starhatch.functions.urls import url_id
from starhatch.operators.frames import union_by_name, with_column_computed_once
from starhatch.operators.sequences import Ordered, last_so_far, sum_so_far
from starhatch.schemas import DIMENSIONS, FACT_COLUMNS, FOREIGN_KEYS, RECORD_FEEDS
from starhatch.scratch import materialize
from starhatch.sinks.lake import Lake
from starhatch.sources.api import parse_listings
from starhatch.sources.staging import DOCUMENT_ORDER, members, filter_valid
from starhatch.sources.star import (
    get_distinct_attributes,
    filter_creature_rows,
    read_dimension_rows,
    read_fact,
)
from starhatch.sources.tables import read_table

# A creature's fact rows should be the Cartesian product of these attribute sets.
FAN_OUT_FACTORS = {
    "origins": ("species_id", "generation_id"),
    "moves": ("move_id",),
    "types": ("type_id",),
    "past_types": ("past_type_id", "past_types_generation_id"),
    "stats": ("stat_id", "stat_value"),
}

# Landed record fields that must be a JSON object or array, mapped to the expected opening bracket.
CONTAINER_FIELDS = {
    "species": "{",
    **dict.fromkeys(("moves", "types", "stats", "past_types", "creature_species"), "["),
}


class InvalidValuesError(ValueError):
    """Raised in strict mode when staged documents contain values that cannot be cast."""


def audit_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary keys of the six dimensions, which are declared but not enforced.

    Returns one row per invalid key: ``null_key``, ``conflict`` if its rows have different names, or else ``repeat``.
    """
    keys = read_dimension_rows(spark, data_dir, DIMENSIONS).groupBy("dimension", "id")
    keys = keys.agg(
        count("*").alias("row_count"), count_distinct("name").alias("name_count")
    )
    problem = (
        when(col("id").isNull(), "null_key")
        .when(col("name_count") > 1, "conflict")
        .when(col("row_count") > 1, "repeat")
    )
    return keys.withColumn("problem", problem).filter(col("problem").isNotNull())


def _count_references(fact_df: DataFrame, dimension: str) -> DataFrame:
    """Count the ``fact_rows`` and ``creatures`` that reference each ``id`` of a dimension."""
    fk_columns = FOREIGN_KEYS[dimension]
    counts = fact_df.groupBy(*dict.fromkeys(["creature_id", *fk_columns])).agg(
        count("*").alias("fact_rows")
    )
    ids = counts.withColumn("id", explode(array_distinct(array(*fk_columns))))
    creature_count = (
        count("creature_id") if len(fk_columns) == 1 else count_distinct("creature_id")
    )
    reference_counts = ids.groupBy("id").agg(
        F.sum("fact_rows").alias("fact_rows"), creature_count.alias("creatures")
    )
    return reference_counts.withColumn("dimension", lit(dimension))


def audit_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table (``missing``) and unreferenced dimension ids (``unused``).

    Past types and their generations also count as references. ``fact_rows`` and ``creatures`` measure the impact.
    """
    fact_df = read_fact(spark, data_dir)
    dim_keys = read_dimension_rows(spark, data_dir, DIMENSIONS).select(
        "dimension", "id", lit(True).alias("listed")
    )
    all_keys = union_by_name(
        [dim_keys, *(_count_references(fact_df, dimension) for dimension in DIMENSIONS)]
    ).filter(col("id").isNotNull())
    key_summary = all_keys.groupBy("dimension", "id").agg(
        when(count("listed") == 0, "missing")
        .when(count("fact_rows") == 0, "unused")
        .alias("problem"),
        coalesce(F.sum("fact_rows"), lit(0)).alias("fact_rows"),
        coalesce(F.sum("creatures"), lit(0)).alias("creatures"),
    )
    return key_summary.filter(col("problem").isNotNull())


def _count_rows_per_creature(fact_df: DataFrame) -> DataFrame:
    """Return partial ``fact_rows`` and ``distinct_rows`` counts, to be summed per creature.

    Rows that differ only in the low six bits of ``move_id`` share a bitmap, which halves the rows shuffled.
    """
    low_bits = coalesce(col("move_id").bitwiseAND(63), lit(0)).cast("int")
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), low_bits)
    grouped = fact_df.groupBy(
        *(column for column in FACT_COLUMNS if column != "move_id"),
        shiftright("move_id", 6),
    )
    counts = grouped.agg(
        count("*").alias("fact_rows"), bit_count(bit_or(bitmask)).alias("distinct_rows")
    )
    return counts.select("creature_id", "fact_rows", "distinct_rows")


def audit_fact_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each creature has exactly one fact row for every combination of its attributes.

    ``expected_rows`` is the product of its distinct origin, move, type, past type and stat counts, with null counted
    as a value. ``verdict`` is ``incomplete`` after a partial load, ``repeated`` after a duplicate load, or else ``ok``.
    """
    fact_df = filter_creature_rows(read_fact(spark, data_dir))
    factor_dfs = [
        get_distinct_attributes(fact_df, *columns).select(
            "creature_id", lit(True).alias(factor)
        )
        for factor, columns in FAN_OUT_FACTORS.items()
    ]
    row_counts = union_by_name(
        [_count_rows_per_creature(fact_df), *factor_dfs]
    ).groupBy("creature_id")
    row_counts = row_counts.agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        reduce(mul, map(count, FAN_OUT_FACTORS)).alias("expected_rows"),
    )
    verdict = (
        when(col("distinct_rows") < col("expected_rows"), "incomplete")
        .when(col("fact_rows") > col("distinct_rows"), "repeated")
        .otherwise("ok")
    )
    return row_counts.withColumn("verdict", verdict)


def audit_listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing response with the entry count it reports.

    ``verdict`` is ``failed`` for an invalid response, ``no_count`` if no count is reported, ``short`` if there are
    fewer distinct ids than reported, ``surplus`` if there are more entries than reported, or else ``complete``.
    """
    is_valid = col("reason").isNull()
    reported_count = col("announced")
    ids = sorted_distinct_ids(transform_or_empty(col("results.url"), url_id))
    listings = parse_listings(read_table(spark, data_dir, "api_listings")).select(
        "listing_id",
        "feed",
        reported_count,
        when(is_valid, size("results")).cast("bigint").alias("entries"),
        when(is_valid, size(ids)).cast("bigint").alias("distinct_ids"),
    )
    verdict = (
        when(col("entries").isNull(), "failed")
        .when(reported_count.isNull(), "no_count")
        .when(col("distinct_ids") < reported_count, "short")
        .when(col("entries") > reported_count, "surplus")
        .otherwise("complete")
    )
    return listings.distinct().withColumn("verdict", verdict)


def _numeric_fields(key: Column, record: Column) -> dict[str, Column]:
    """Map a creature member's key and each of its numeric field paths to an array of raw string values."""
    past_types = record["past_types"]
    return {
        "key": array(key),
        "species.id": array(record["species"]["id"]),
        "moves.id": record["moves"]["id"],
        "types.id": record["types"]["id"],
        "stats.id": record["stats"]["id"],
        "stats.base_stat": record["stats"]["base_stat"],
        "past_types.generation.id": past_types["generation"]["id"],
        "past_types.types.id": flatten(array_compact(past_types["types"]))["id"],
    }


def audit_staged_casts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Report values in staged creature documents that would fail a numeric cast.

    Returns one row per document, member and field, with its ``bad_values`` count; missing and null values are valid.
    A document that is not a JSON object is reported under the field ``document``. With ``strict``, any violation
    raises ``InvalidValuesError`` after the results are written.
    """
    documents = read_table(spark, data_dir, "staged_documents")
    documents = documents.filter(
        (col("feed") == "creature") & col("json_data").isNotNull()
    )
    schema = build_struct_schema(LANDED_FIELDS[name] for name in CREATURE_COLUMNS)
    parsed_df = with_column_computed_once(
        documents, "members", parse_as(col("json_data"), f"map<string,{schema}>")
    )
    parsed_df = parsed_df.withColumn("unreadable", col("members").isNull().cast("int"))
    parsed_df = parsed_df.select(
        "document_id",
        "unreadable",
        explode_outer("members").alias("record_key", "record"),
    )

    raw_values = _numeric_fields(col("record_key"), col("record"))
    counts = {
        field: array_size(F.filter(values, is_bad_number))
        for field, values in raw_values.items()
    }
    counts["document"] = col("unreadable")
    counts_by_field = map_from_arrays(
        lit(list(counts)), array(*counts.values()).cast("array<bigint>")
    )
    audit_df = parsed_df.select(
        "document_id",
        "record_key",
        explode(counts_by_field).alias("field", "bad_values"),
    )

    table = Lake(spark, out_dir).table("audits/staged_casts")
    violations = table.replace(audit_df.filter(col("bad_values") > 0))
    if strict and not violations.isEmpty():
        raise InvalidValuesError(
            f"{violations.count()} staged fields cannot be cast to numbers; see {table.path}"
        )
    return violations


def audit_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose exact payload was already staged in the same feed, which a plain insert would duplicate.

    Returns one row per duplicate load, with its ``load_no`` (starting at 2), the delay since the first load, and
    whether the same user ran both. Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    documents = read_table(spark, data_dir, "staged_documents").filter(
        col("json_data").isNotNull()
    )
    digests = materialize(
        documents.withColumn("json_data", fingerprint(col("json_data")))
    )
    first_load = when(
        col("load_no") == 1, struct("document_id", "copied_at", "copied_by")
    )
    loads = Ordered.by_range(digests, ["json_data", "feed"], DOCUMENT_ORDER).scan(
        load_no=sum_so_far(lit(1))
    )
    loads = loads.scan(first=last_so_far(first_load)).rows
    return loads.filter(col("load_no") > 1).select(
        "document_id",
        "feed",
        col("first.document_id").alias("first_document_id"),
        "load_no",
        elapsed(col("first.copied_at"), col("copied_at"), timedelta(seconds=1)).alias(
            "delay_seconds"
        ),
        (col("copied_by") == col("first.copied_by")).alias("same_user"),
    )


def audit_staged_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema violations in staged records: fields that silently load no data without failing a cast.

    Returns one row per feed, top-level ``field`` and ``problem``: ``absent``, ``null``, ``wrong_kind`` (e.g. a string
    instead of an array), or ``unknown`` (and therefore never loaded). ``records`` counts all staged versions.
    """
    documents = read_table(spark, data_dir, "staged_documents")
    violations = union_by_name(
        _find_schema_violations(filter_valid(members(documents, feed)), feed)
        for feed in RECORD_FEEDS
    )
    return violations.groupBy("feed", "field", "problem").agg(
        count("*").alias("records"),
        F.min("copied_at").alias("first_seen"),
        F.max("copied_at").alias("last_seen"),
    )


def _find_schema_violations(records: DataFrame, feed: str) -> DataFrame:
    records = with_column_computed_once(
        records, "fields", split_json_members(col("record"))
    )
    expected_keys = WANTED_KEYS[feed]
    field = col("field")
    all_keys = array_union(
        lit(list(expected_keys)), coalesce(map_keys("fields"), array())
    )
    value = try_element_at("fields", field)
    type_mismatches = [
        (field == key) & ~value.startswith(bracket)
        for key, bracket in CONTAINER_FIELDS.items()
    ]
    problem = (
        when(~field.isin(*expected_keys), "unknown")
        .when(value.isNull(), "absent")
        .when(value == "null", "null")
        .when(reduce(or_, type_mismatches), "wrong_kind")
    )
    fields_df = records.withColumn("field", explode(all_keys))
    return fields_df.select(
        lit(feed).alias("feed"), field, problem.alias("problem"), "copied_at"
    ).dropna()
