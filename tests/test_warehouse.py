"""Tests for the load jobs' persisted output, failure recovery and idempotency."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from starhatch.operators import copies
from starhatch.plans import (
    dimensions,
    drift,
    facts,
    fetch,
    logs,
    marts,
    publishing,
    repairs,
    warehouse,
)
from starhatch.plans.audits import InvalidValuesError
from starhatch.plans.staging import Staging
from starhatch.schemas import DIMENSIONS
from starhatch.session import scoped_settings
from starhatch.sources.tables import read_table
from starhatch.streaming import changefeed, ingest, star
from starhatch.views import create_lake_views
from tests.awkward import API_BASE_URL
from tests.support import (
    LARGE_DATA_SETTINGS,
    to_multiset,
    query_expected_rows,
    stopped_while_writing,
    read_text_lines,
    write_tables,
)


def assert_unique_keys(lake, dimension_names):
    for name in dimension_names:
        keys = [row[0] for row in lake.star_table(f"dim_{name}").read().collect()]
        assert keys and None not in keys and len(keys) == len(set(keys))


@pytest.mark.parametrize(
    "job, loaded, quarantine",
    [
        (dimensions.load_generation_dimension, ["generation"], "dim_generation"),
        (dimensions.load_creature_dimension, ["creature"], "dim_creature"),
        (dimensions.load_species_dimension, ["species"], "dim_species"),
        (dimensions.load_listing_dimensions, ["type", "move"], "listing_entries"),
        (dimensions.load_stat_dimension, ["stat"], None),
        (dimensions.merge_dimensions, dimensions.MERGED_DIMENSIONS, None),
        (repairs.repair_dimensions, DIMENSIONS, None),
    ],
)
def test_dimensions_are_stored_with_unique_keys(
    spark, lake, awkward_dir, job, loaded, quarantine
):
    job(spark, awkward_dir, lake.root)
    assert_unique_keys(lake, loaded)
    if quarantine:
        assert {row.reason for row in lake.quarantine(quarantine).read().collect()} in (
            {"bad_key"},
            {"bad_id"},
        )


def test_bridge_tables_match_wide_fact_table(spark, lake, awkward_dir):
    facts.load_star_bridges(spark, awkward_dir, lake.root)
    create_lake_views(spark, lake.root)
    assert to_multiset(spark.table("fact_table")) == query_expected_rows(
        "load_fact_table", awkward_dir
    )
    assert {row.feed for row in lake.quarantine("record_keys").read().collect()} == {
        "creature",
        "generation",
    }


def test_strict_load_fails_before_writing_fact_table(spark, lake, awkward_dir):
    with pytest.raises(InvalidValuesError):
        facts.load_fact_table(spark, awkward_dir, lake.root, strict=True)
    assert not lake.star_table("fact_table").writes()
    assert to_multiset(lake.table("audits/staged_casts").read()) == query_expected_rows(
        "audit_staged_casts", awkward_dir
    )


def test_strict_load_accepts_valid_documents(spark, lake, tmp_path):
    staged_rows = [
        (
            1,
            "creature",
            '{"7": {"moves": [{"id": "3"}, {"id": null}]}}',
            datetime(2024, 1, 1),
            "loader",
        )
    ]
    fact_df = facts.load_fact_table(
        spark,
        write_tables(tmp_path, staged_documents=staged_rows),
        lake.root,
        strict=True,
    )
    assert fact_df.collect() == [(7, None, None, 3, *[None] * 5)]


def test_fact_merge_is_idempotent(spark, lake, awkward_dir, tmp_path):
    facts.merge_fact_table(spark, awkward_dir, lake.root)
    merged_rows = lake.star_table("fact_table").read().collect()
    staged_rows = read_table(spark, awkward_dir, "staged_documents").collect()
    facts.merge_fact_table(
        spark,
        write_tables(tmp_path, fact_table=merged_rows, staged_documents=staged_rows),
        lake.root,
    )
    assert to_multiset(lake.star_table("fact_table").read()) == to_multiset(merged_rows)


def test_incremental_merge_rewrites_only_changed_bucket(spark, lake, tmp_path):
    def make_staged_rows(day, creature_id, move_id):
        document = json.dumps({creature_id: {"moves": [{"id": move_id}]}})
        return [(day, "creature", document, datetime(2024, 1, day), "loader")]

    def read_move_by_creature():
        return dict(table.read().select("creature_id", "move_id").collect())

    table = lake.star_table("fact_table")
    fact_rows = [
        (creature_id, None, None, 1, *[None] * 5)
        for creature_id in (None, 1, 5000, 5001)
    ]
    facts.merge_fact_table(
        spark,
        write_tables(
            tmp_path, fact_table=fact_rows, staged_documents=make_staged_rows(1, 1, 2)
        ),
        lake.root,
    )
    files_before = set(table.read().inputFiles())
    data_dir = write_tables(tmp_path, staged_documents=make_staged_rows(2, 5000, 3))
    with stopped_while_writing("fact_table"):
        facts.merge_fact_table(spark, data_dir, lake.root)
    assert read_move_by_creature() == {None: 1, 1: 2, 5000: 1, 5001: 1}
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        facts.merge_fact_table(spark, data_dir, lake.root)
    assert (
        read_move_by_creature() == {None: 1, 1: 2, 5000: 3, 5001: 1}
        and table.read().count() == 4
    )
    assert {
        path.split("/")[-2] for path in files_before ^ set(table.read().inputFiles())
    } == {"bucket=4"}


def count_rows_per_write_task(lake):
    file_names = (
        lake.star_table("fact_table").read().select("_metadata.file_name").collect()
    )
    return Counter(name.split("-")[1] for (name,) in file_names)


def make_staged_rows_with_moves(creature_ids, num_moves):
    record = {"moves": [{"id": move_id} for move_id in range(num_moves)]}
    return [
        (
            1,
            "creature",
            json.dumps(dict.fromkeys(creature_ids, record)),
            datetime(2024, 1, 1),
            "loader",
        )
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_merge_limits_rows_per_write_task(spark, lake, tmp_path, monkeypatch, settings):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 200)
    # A single-word Bloom filter gives false positives for nearly every ID, including null.
    monkeypatch.setattr(copies, "FILTER_WORDS", 1)

    def make_fact_rows(creature_ids, num_moves):
        return [
            (creature_id, None, None, move_id, *[None] * 5)
            for creature_id in creature_ids
            for move_id in range(num_moves)
        ]

    unchanged_rows = make_fact_rows([None, 7], 1000) + make_fact_rows([7, 9000], 3)
    updated_ids = range(1000, 1400)
    write_tables(
        tmp_path,
        fact_table=unchanged_rows + make_fact_rows(updated_ids, 1),
        staged_documents=make_staged_rows_with_moves(updated_ids, 10),
    )
    with scoped_settings(spark, settings):
        facts.merge_fact_table(spark, str(tmp_path), lake.root)
    assert to_multiset(lake.star_table("fact_table").read()) == to_multiset(
        unchanged_rows + make_fact_rows(updated_ids, 10)
    )
    assert max(count_rows_per_write_task(lake).values()) <= 300


def test_published_marts_match_merged_tables(spark, lake, awkward_dir, tmp_path):
    rows = publishing.publish_marts_after_merge(spark, awkward_dir, lake.root).collect()
    table_names = [
        "fact_table",
        *(f"dim_{name}" for name in dimensions.MERGED_DIMENSIONS),
    ]
    merged_dir = write_tables(
        tmp_path,
        **{name: lake.star_table(name).read().collect() for name in table_names},
    )
    expected = [
        ("type", None, name, None, None, *rest)
        for name, *rest in query_expected_rows("type_popularity", merged_dir)
    ]
    expected += [
        ("move", *row[:2], None, None, *row[2:])
        for row in query_expected_rows("move_popularity", merged_dir)
    ]
    expected += [
        ("rating", *row[:2], None, None, row[2], None, None)
        for row in query_expected_rows("creature_rating", merged_dir)
    ]
    expected += [
        ("matrix", None, *row, None, None)
        for row in query_expected_rows("type_generation_matrix", merged_dir)
    ]
    assert to_multiset(rows) == to_multiset(expected)


def test_publish_after_merge_limits_task_size_and_preserves_session_config(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 200)
    fact_rows = [(1, None, None, 0, *[None] * 5), (2, None, None, 1, *[None] * 5)]
    staged_rows = make_staged_rows_with_moves([2], 3000)
    dim_move_rows = [(0, "first"), (1, "second")]
    data_dir = write_tables(
        tmp_path,
        fact_table=fact_rows,
        staged_documents=staged_rows,
        dim_move=dim_move_rows,
    )
    original_settings = spark.conf.getAll
    rows = publishing.publish_marts_after_merge(spark, data_dir, lake.root).collect()
    assert {row.name: row.value for row in rows if row.mart == "move" and row.name} == {
        "first": 2,
        "second": 1,
    }
    assert max(count_rows_per_write_task(lake).values()) <= 300
    assert spark.conf.getAll == original_settings


def test_deploy_recovers_from_failure_in_each_layer(spark, lake, awkward_dir):
    for table in ("staging", "storage/bridge_move", "marts/creature_rating"):
        with stopped_while_writing(table):
            warehouse.deploy_warehouse(spark, awkward_dir, lake.root)
    summary_df = warehouse.deploy_warehouse(spark, awkward_dir, lake.root)
    assert to_multiset(summary_df) == query_expected_rows(
        "deploy_warehouse", awkward_dir
    )
    assert to_multiset(Staging(lake).load_history()) == query_expected_rows(
        "stream_stage_landing_files", awkward_dir
    )
    assert len(lake.star_table("dim_creature").writes()) == 1
    assert_unique_keys(lake, DIMENSIONS)

    reader_session = spark.newSession()
    create_lake_views(reader_session, lake.root)
    fact_df, types_df, generations_df = map(
        reader_session.table, ("fact_table", "dim_type", "dim_generation")
    )
    matrix_df = marts.build_matrix_mart(
        marts.count_by_type_and_generation(fact_df, types_df, generations_df),
        marts.collect_generation_names(generations_df),
    )
    assert to_multiset(reader_session.table("type_generation_matrix")) == to_multiset(
        matrix_df
    )
    assert to_multiset(reader_session.table("type_popularity")) == to_multiset(
        marts.build_type_mart(marts.count_creatures_by_dimension(fact_df, types_df))
    )


def answer(response_id, **body):
    return (
        response_id,
        1,
        f"{API_BASE_URL}/creature/{body['id']}/",
        datetime(2024, 4, response_id),
        200,
        json.dumps(body),
    )


def rated(response_id, creature_id, name, base_stat):
    return answer(
        response_id,
        id=creature_id,
        name=name,
        stats=[{"base_stat": base_stat, "stat": {"url": f"{API_BASE_URL}/stat/1/"}}],
    )


def test_rating_refresh_recovers_and_ingests_new_responses(spark, lake, tmp_path):
    data_dir = write_tables(
        tmp_path, api_responses=[rated(1, 1, "old", 10), rated(2, 2, "it's None", 20)]
    )
    for table in ("landing_files/creature.json", "staging", "storage/bridge_stat"):
        with stopped_while_writing(table):
            warehouse.refresh_rating_from_responses(spark, data_dir, lake.root)
    write_tables(tmp_path, api_responses=[rated(3, 1, "new", 30)])
    ratings_df = warehouse.refresh_rating_from_responses(spark, data_dir, lake.root)
    assert ratings_df.collect() == [(1, "new", 30), (2, "it's None", 20)]
    assert Staging(lake).table("creature").count() == 3


def test_typed_staging_widens_schema_and_preserves_existing_rows(spark, lake, tmp_path):
    first_response = answer(1, id=1, mass=3, tag=7, dropped=True, moves=[{"level": 1}])
    drift.evolve_typed_staging(
        spark,
        write_tables(tmp_path, api_responses=[first_response, first_response]),
        lake.root,
    )
    second_response = answer(
        2, id=2, mass=2.5, tag={"a": 1}, moves=[{"level": 2, "note": "x"}]
    )
    typed_df = drift.evolve_typed_staging(
        spark,
        write_tables(tmp_path, api_responses=[first_response, second_response]),
        lake.root,
    )
    assert dict(typed_df.dtypes)["record"] == (
        "struct<dropped:boolean,id:bigint,mass:decimal(38,1),moves:array<struct<level:bigint,note:string>>,tag:string>"
    )
    expected = [
        (True, 1, Decimal(3), [(1, None)], "7"),
        (None, 2, Decimal("2.5"), [(2, "x")], '{"a":1}'),
    ]
    assert to_multiset(typed_df.select("record.*")) == to_multiset(expected)
    assert lake.table("typed/shapes").read().count() == 2


def test_typed_staging_contains_all_valid_responses(spark, data_dir):
    typed_df = drift.evolve_typed_staging(spark, data_dir).selectExpr(
        "response_id", "CAST(record.id AS bigint)"
    )
    assert to_multiset(typed_df) == to_multiset(
        (row[0], row[4])
        for row in query_expected_rows("route_responses", data_dir)
        if row[3] == "ok"
    )


def test_exceeding_path_limit_preserves_typed_fields_and_numeric_precision(
    spark, lake, tmp_path
):
    bodies = [
        {"mass": 123456789012345679, "by": [{"a": 0}]},
        {"mass": 0.5, "by": [{"a": 1}, {"b": [2], "c": "3"}]},
    ]
    for response_id, body in enumerate(bodies, 1):
        data_dir = write_tables(
            tmp_path, api_responses=[answer(response_id, id=response_id, **body)]
        )
        typed_df = drift.evolve_typed_staging(spark, data_dir, lake.root, most_paths=5)
    assert [
        (*row.record, row.untyped) for row in typed_df.orderBy("response_id").collect()
    ] == [
        ([(0,)], 1, 123456789012345679, {}),
        (
            [(1,), (None,)],
            2,
            Decimal("0.5"),
            {'["by"][1]["b"]': "[2]", '["by"][1]["c"]': '"3"'},
        ),
    ]


def test_schema_profile_handles_deep_nesting_and_invalid_unicode_keys(spark, tmp_path):
    body = {
        "id": 1,
        "\ud800": None,
        "\ud801": True,
        "deep": json.loads("[" * 300 + "]" * 300),
    }
    rows = drift.profile_response_schema(
        spark, write_tables(tmp_path, api_responses=[answer(1, **body)])
    ).collect()
    assert to_multiset((row.kind,) for row in rows) == {
        ("array",): 300,
        ("number",): 1,
        ("null",): 1,
        ("boolean",): 1,
    }


def listing(listing_id, feed, *entry_ids):
    results = [
        {"name": f"{feed} {entry_id}", "url": f"{API_BASE_URL}/{feed}/{entry_id}/"}
        for entry_id in entry_ids
    ]
    body = json.dumps({"count": len(entry_ids), "results": results})
    return (
        listing_id,
        1,
        f"{API_BASE_URL}/{feed}/?limit=9",
        datetime(2024, 4, 1),
        200,
        body,
    )


def creature(response_id, creature_id, value):
    """Build a creature response with its type ID, move ID and base stat all set to ``value``."""
    links = {
        f"{feed}s": [{feed: {"url": f"{API_BASE_URL}/{feed}/{value}/"}}]
        for feed in ("type", "move")
    }
    stats = [{"base_stat": value, "stat": {"url": f"{API_BASE_URL}/stat/1/"}}]
    return answer(
        response_id,
        id=creature_id,
        name="imp",
        species={"url": f"{API_BASE_URL}/species/7/"},
        stats=stats,
        **links,
    )


def write_small_source(output_dir, **extra_tables):
    generation_body = json.dumps(
        {
            "id": 1,
            "name": "first",
            "creature_species": [{"name": "s", "url": f"{API_BASE_URL}/species/7/"}],
        }
    )
    listings = [listing(1, "creature", 1), listing(2, "generation", 1)]
    listings += [listing(3, "type", 1, 2), listing(4, "move", 1, 2)]
    responses = [
        creature(1, 1, 1),
        (
            2,
            1,
            f"{API_BASE_URL}/generation/1/",
            datetime(2024, 4, 2),
            200,
            generation_body,
        ),
    ]
    return write_tables(
        output_dir, api_listings=listings, api_responses=responses, **extra_tables
    )


def test_fetch_ingest_change_feed_and_marts_run_on_shared_lake(spark, lake, tmp_path):
    def fetch_and_publish_marts(data_dir):
        fetch.fetch_and_land_catalog(spark, data_dir, lake.root)
        star.stream_load_star(spark, lake.root, lake.root)
        rows = (
            publishing.publish_marts(spark, lake.root, lake.root)
            .filter("value > 0")
            .collect()
        )
        return {row.mart: (row.name, row.value) for row in rows}

    def build_expected_marts(value):
        type_count = (f"type {value}", 1)
        return {
            "type": type_count,
            "move": (f"move {value}", 1),
            "rating": ("imp", value),
            "matrix": type_count,
        }

    assert fetch_and_publish_marts(
        write_small_source(tmp_path)
    ) == build_expected_marts(1)
    assert fetch_and_publish_marts(
        write_tables(tmp_path, api_responses=[creature(3, 1, 2)])
    ) == build_expected_marts(2)
    assert changefeed.stream_creature_rating(spark, lake.root, lake.root).collect() == [
        (1, "imp", 2)
    ]
    assert facts.load_fact_table(spark, lake.root, lake.root).collect() == [
        (1, 7, 1, 2, 2, None, None, 1, 2)
    ]
    logs.append_run_log(spark, str(tmp_path), lake.root)
    logs.daily_generation_count(spark, str(tmp_path), lake.root)
    log_prefix_counts = to_multiset(
        (line.split("] ")[1].split()[0],) for line in read_text_lines(lake.log())
    )
    assert log_prefix_counts == {
        ("Listing",): 2,
        ("Landing",): 4,
        ("Fetch",): 2,
        ("Got",): 4,
        ("Current",): 1,
    }


def test_rerun_stages_and_parses_only_new_files(spark, lake, tmp_path):
    for data_dir in [write_small_source(tmp_path)] * 2:
        warehouse.refresh_warehouse_from_answers(spark, data_dir, lake.root)
        assert Staging(lake).documents().count() == 4
    write_tables(tmp_path, api_responses=[creature(3, 1, 2)])
    assert ("rating", 1, 2) in to_multiset(
        warehouse.refresh_warehouse_from_answers(spark, data_dir, lake.root)
    )
    parsed_tables = [
        lake.table(f"typed/{name}")
        for name in ("creature_members", "generation_members", "listing_entries")
    ]
    assert [
        table.load(table.current_paths()[1:]).count() for table in parsed_tables
    ] == [1, 0, 0]


def test_deliveries_are_landed_staged_and_logged_exactly_once_after_failure(
    spark, lake, tmp_path
):
    failed_response = (
        4,
        1,
        f"{API_BASE_URL}/creature/1/",
        datetime(2024, 4, 4),
        500,
        "busy",
    )
    data_dir = write_small_source(
        tmp_path, later_responses=[creature(3, 1, 2), failed_response]
    )
    with stopped_while_writing("landing_files/generation.json"):
        ingest.ingest_fetched_deliveries(spark, data_dir, lake.root)
    staged_df = ingest.ingest_fetched_deliveries(spark, data_dir, lake.root)
    assert (
        to_multiset(staged_df)
        == query_expected_rows("ingest_fetched_deliveries", data_dir)
        and staged_df.count() == 7
    )
    assert to_multiset(
        lake.quarantine("delivery2_responses").read().select("response_id", "reason")
    ) == {(4, "http_error"): 1}
    completion_messages = [
        line.split("] ")[1]
        for line in read_text_lines(lake.log())
        if line.endswith("finished")
    ]
    assert len(completion_messages) == len(set(completion_messages)) == 5
