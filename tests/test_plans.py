"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starhatch.functions.records import CREATURE_COLUMNS
from starhatch.jobs import discover_jobs
from starhatch.operators.ranking import top_n_per_group
from starhatch.operators.shapes import Seen, widen_schema
from starhatch.plans import (
    audits,
    creature_types,
    drift,
    fetch,
    marts,
    moves,
    ratings,
    staging,
    traffic,
)
from starhatch.session import scoped_settings
from starhatch.sources.api import parse_valid_responses
from starhatch.sources.staging import get_latest_creatures
from starhatch.sources.star import profiles, read_fact
from starhatch.sources.tables import read_table
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_typed_parses(plan):
    return len(
        re.findall(
            r"from_json\(StructField\(members,(?:MapType\(StringType,)+StructType", plan
        )
    )


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "job",
    [
        audits.audit_fact_fanout,
        audits.audit_fact_orphans,
        audits.audit_listing_completeness,
        creature_types.type_transitions,
        drift.profile_response_schema,
        fetch.project_record_keys,
        marts.dated_creature_types,
        marts.type_generation_pivot,
        moves.approx_move_popularity,
        ratings.rating_rollup,
        traffic.audit_fetch_rate,
    ],
)
def test_job_avoids_python_udfs_cross_joins_and_single_partition_stages(
    spark, catalog_dir, plan_of, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow",
        plan_of(job(spark, catalog_dir)),
    )


@pytest.mark.parametrize(
    "job", [traffic.audit_fetch_rate, traffic.approx_rolling_fetch_reach]
)
def test_traffic_jobs_prune_body_column(spark, catalog_dir, plan_of, job):
    scans = get_scanned_columns(plan_of(job(spark, catalog_dir)))
    assert scans and all("body" not in columns for columns in scans)


def test_move_mart_reads_two_fact_columns_and_sorts_only_distinct_counts(
    spark, catalog_dir, plan_of
):
    counts_df = marts.count_creatures_by_dimension(
        read_fact(spark, catalog_dir), read_table(spark, catalog_dir, "dim_move")
    )
    plan = plan_of(marts.move_mart(counts_df))
    assert all(
        columns <= {"creature_id", "move_id", "move_name"}
        for columns in get_scanned_columns(plan)
    )
    (single_partition_input,) = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: SinglePartition", plan
    )
    assert "move_id" not in single_partition_input


def test_flatten_pushes_down_filter_and_parses_once_without_shuffle(
    spark, catalog_dir, plan_of
):
    plan = plan_of(staging.flatten_past_types(spark, catalog_dir))
    assert "EqualTo(feed,creature)" in plan and "Exchange" not in plan
    assert count_typed_parses(plan) == 1


def test_valid_responses_are_parsed_once(spark, catalog_dir, plan_of):
    plan = plan_of(
        parse_valid_responses(
            read_table(spark, catalog_dir, "api_responses"), *CREATURE_COLUMNS
        )
    )
    assert "EqualTo(status,200)" in plan and count_typed_parses(plan) == 1


def test_get_latest_creatures_aggregates_before_shuffle(spark, catalog_dir, plan_of):
    plan = plan_of(
        get_latest_creatures(read_table(spark, catalog_dir, "staged_documents"), "name")
    )
    assert "partial_max_by" in plan and "Window" not in plan


def test_profiles_deduplicate_fact_rows_before_collecting_sets(
    spark, catalog_dir, plan_of
):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(profiles(read_fact(spark, catalog_dir), "type_ids")),
        re.MULTILINE,
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("ObjectHashAggregate")
    )


def test_schema_inference_aggregates_without_sorting_values(
    spark, plan_of, monkeypatch
):
    bodies_df = spark.createDataFrame(
        [('{"a": [10, null, 0.5], "b": 1}',), ('{"b": true}',)], "body string"
    )
    collected_dfs = []
    original_collect = type(bodies_df).collect
    monkeypatch.setattr(
        type(bodies_df),
        "collect",
        lambda df: collected_dfs.append(df) or original_collect(df),
    )
    schema = widen_schema({}, bodies_df, bodies_df.body, 10)
    assert schema == {
        '["a"]': Seen("array"),
        '["a"][]': Seen("number", 2, 1),
        '["b"]': Seen("string", 1),
    }
    (paths_df,) = collected_dfs
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(paths_df), re.MULTILINE)
    pre_shuffle_operators = operators[: operators.index("Exchange")]
    assert (
        pre_shuffle_operators[-1] == "HashAggregate"
        and "Sort" not in pre_shuffle_operators
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, catalog_dir, plan_of):
    fact_df = read_fact(spark, catalog_dir)
    assert "3, Partial" in plan_of(
        top_n_per_group(fact_df, [fact_df.stat_value], 3, within=["type_id"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "route_responses",
        "project_record_keys",
        "repair_landing_text",
        "profile_response_schema",
        "evolve_typed_staging",
        "stage_landing_files",
        "stream_stage_landing_files",
    ],
)
def test_payloads_are_shuffled_only_after_duplicate_key_filter(
    spark, awkward_dir, plan_of, monkeypatch, name
):
    output_dfs = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: output_dfs.append(df) or original_init(writer, df),
    )
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        output_dfs.append(discover_jobs()[name](spark, awkward_dir))
        plans = list(map(plan_of, output_dfs))
    payload_shuffle_pattern = (
        r"Exchange\nInput \[\d+\]: .*\b(?:body|content|first|record|json_text)#"
    )
    pre_shuffle_plans = [
        plan[: match.start()]
        for plan in plans
        for match in re.finditer(payload_shuffle_pattern, plan)
    ]
    assert len(pre_shuffle_plans) == 1
    assert re.findall(r"Join type: (\w+)", pre_shuffle_plans[0])[-1] == "LeftSemi"
