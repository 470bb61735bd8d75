"""Streaming results must be independent of batch boundaries, arrival order and restarts."""

import re
from datetime import datetime

import pytest

from starhatch.jobs import discover_jobs
from starhatch.sources.tables import stream_table
from starhatch.streaming import ingest, monitors
from starhatch.streaming.runner import deduplicate_stream
from tests import awkward
from tests.support import (
    to_multiset,
    query_expected_rows,
    stopped_while_writing,
    write_tables,
)

# For each streaming job, the table whose write is made to fail while its other writes succeed.
FAILURE_POINTS = {
    "stream_stage_landing_files": "staging",
    "stream_distinct_responses": "fetch/sightings",
    "stream_merge_creatures": "quarantine/live_creatures",
    "stream_creature_rating": "live/creature_rating",
    "stream_type_popularity": "live/type_counts",
    "stream_move_popularity": "live/creature_moves",
    "stream_load_star": "live/facts",
    "stream_type_generation_matrix": "live/matrix_cells",
    "stream_daily_generation_count": "monitors/generation_count",
    "stream_fetch_windows": "monitors/fetch_windows",
    "stream_log_sessions": "monitors/log_sessions",
    "stream_listed_fetch_join": "monitors/answers",
}
STREAMED_TABLES = (
    "api_listings",
    "api_responses",
    "run_log",
    "landing_files",
    "staged_documents",
)


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_stream_recovers_from_mid_batch_failure(spark, lake, tmp_path, name):
    job = discover_jobs()[name]
    tables = awkward.tables(seed=2)

    def write_batch(batch_index):
        return write_tables(
            tmp_path,
            **{table: tables[table][batch_index::3] for table in STREAMED_TABLES},
        )

    data_dir = write_batch(0)
    assert to_multiset(job(spark, data_dir, lake.root)) == query_expected_rows(
        name, data_dir
    )
    write_batch(1)
    write_batch(2)
    with stopped_while_writing(FAILURE_POINTS[name]):
        job(spark, data_dir, lake.root, files_per_batch=1)
    result_df = job(spark, data_dir, lake.root, files_per_batch=1)
    assert to_multiset(result_df) == query_expected_rows(name, data_dir)
    assert to_multiset(job(spark, data_dir, lake.root)) == query_expected_rows(
        name, data_dir
    )
    if name == "stream_merge_creatures":
        invalid_keys = [
            row[:2]
            for row in query_expected_rows("audit_staged_casts", data_dir)
            if row[2] == "key"
        ]
        assert invalid_keys and to_multiset(
            lake.quarantine("live_creatures").read().drop("reason")
        ) == to_multiset(invalid_keys)
    if job is ingest.stream_distinct_responses:
        contents_df = lake.table("fetch/contents").read()
        assert (
            contents_df.count() == contents_df.distinct().count() == result_df.count()
        )


def test_every_streaming_job_has_a_failure_point():
    assert FAILURE_POINTS.keys() == {
        name for name in discover_jobs() if name.startswith("stream_")
    }


def test_deduplicate_stream_reduces_duplicates_before_shuffle(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, run_log=[(1, 1, "again")] * 30_000 + [(1, 2, None)]
    )
    deduplicated_df = deduplicate_stream(
        stream_table(spark, data_dir, "run_log"), ["run_id", "line_no"]
    )
    writer = (
        deduplicated_df.writeStream.format("memory")
        .queryName("delivered")
        .trigger(availableNow=True)
    )
    query = (
        writer.outputMode("update")
        .option("checkpointLocation", str(tmp_path / "position"))
        .start()
    )
    query.awaitTermination()
    assert to_multiset(spark.table("delivered")) == to_multiset(
        [(1, 1, "again"), (1, 2, None)]
    )
    plan_node = query._jsq.streamingQuery().lastExecution().executedPlan()
    assert not re.search("Arrow|Pandas|Python", plan_node.toString())
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert 0 < plan_node.metrics().apply("shuffleRecordsWritten").value() < 10


def test_fetch_windows_deduplicate_across_batches(spark, lake, tmp_path):
    def ingest_and_get_windows(*response_ids):
        responses = [
            (
                response_id,
                1,
                f"{awkward.API_BASE_URL}/creature/1/",
                datetime(2024, 4, 1, 10, response_id),
                500,
                "é",
            )
            for response_id in response_ids
        ]
        windows_df = monitors.stream_fetch_windows(
            spark, write_tables(tmp_path, api_responses=responses), lake.root
        )
        return sorted(
            (row.window_start.minute, row.requests, row.errors, row.body_bytes)
            for row in windows_df.collect()
        )

    assert ingest_and_get_windows(6, 6) == [(0, 1, 1, 2), (5, 1, 1, 2)]
    assert ingest_and_get_windows(6, 11) == [(0, 1, 1, 2), (5, 2, 2, 4), (10, 1, 1, 2)]


def test_late_event_merges_two_sessions(spark, lake, tmp_path):
    def ingest_and_get_sessions(*minutes):
        lines = [
            (1, minute, f"[01-04-2024 10:{minute}:00: INFO] Working")
            for minute in minutes
        ]
        sessions_df = monitors.stream_log_sessions(
            spark, write_tables(tmp_path, run_log=lines), lake.root
        )
        return sorted(
            (row.session_start.minute, row.session_end.minute, row.entries)
            for row in sessions_df.collect()
        )

    assert ingest_and_get_sessions(10, 20, 26) == [
        (10, 10, 1),
        (20, 20, 1),
        (26, 26, 1),
    ]
    assert ingest_and_get_sessions(15, 20) == [(10, 20, 3), (26, 26, 1)]


def test_raw_landing_files_are_staged_incrementally(spark, lake, tmp_path):
    def ingest_and_get_load_history(files):
        for path, content in files.items():
            file = tmp_path / "landing_files" / path
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(content)
        return to_multiset(
            ingest.stream_stage_landing_files(spark, str(tmp_path), lake.root).drop(
                "file_id"
            )
        )

    first_batch = {
        "a/creature.json": "[{'1': None},\n {'2': {}, '3': {}}]",
        "a/old_creature.json": "{}",
    }
    assert ingest_and_get_load_history(first_batch) == to_multiset(
        [("creature", "loaded", 2, 3)]
    )
    # The truncated move file is synthetic test data.
    second_batch = {"b c/move.json": "{'move': [", "b c/type.json": " "}
    expected = [
        ("creature", "loaded", 2, 3),
        ("move", "rejected", 0, 0),
        ("type", "loaded", 1, 0),
    ]
    assert ingest_and_get_load_history(second_batch) == to_multiset(expected)
