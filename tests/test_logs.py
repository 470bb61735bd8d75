"""Tests for writing job logs and parsing log files from disk."""

from starhatch.plans import logs
from starhatch.session import scoped_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    to_multiset,
    query_expected_rows,
    read_text_lines,
)


def test_run_log_append_preserves_existing_lines_without_duplicates(
    spark, lake, awkward_dir, catalog_dir
):
    for data_dir in (awkward_dir, catalog_dir, catalog_dir):
        logs.append_run_log(spark, data_dir, lake.root)
    expected = [
        row[2]
        for data_dir in (awkward_dir, catalog_dir)
        for row in query_expected_rows("append_run_log", data_dir)
    ]
    assert sorted(read_text_lines(lake.log())) == sorted(expected)


def test_daily_generation_count_runs_for_one_day_or_all_days(spark, lake, catalog_dir):
    expected = sorted(query_expected_rows("daily_generation_count", catalog_dir))
    single_day_df = logs.daily_generation_count(
        spark, catalog_dir, lake.root, day=expected[3][0].isoformat()
    )
    assert to_multiset(single_day_df) == to_multiset([expected[3]])
    assert to_multiset(
        logs.daily_generation_count(
            spark, catalog_dir, lake.root, day=expected[6][0].isoformat()
        )
    ) == to_multiset([expected[6]])
    logs.daily_generation_count(spark, catalog_dir, lake.root)
    assert sorted(read_text_lines(lake.log())) == sorted(row[-1] for row in expected)


def test_compacted_files_are_in_chronological_order(spark, lake, catalog_dir):
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        logs.compact_run_log(spark, catalog_dir, lake.root)
    compacted_log = lake.text("logs/compacted.log")
    assert len(compacted_log.read().inputFiles()) > 1
    assert read_text_lines(compacted_log) == [
        row[-1] for row in sorted(query_expected_rows("compact_run_log", catalog_dir))
    ]


def test_parses_log_files_from_disk(spark, tmp_path):
    (tmp_path / "run_log").mkdir()
    (tmp_path / "run_log" / "fetch.log").write_bytes(
        b"\n[01-04-2024 16:50:06: ERROR] Status 500\r\n  at fetch\n"
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "20"}):
        parsed_df = logs.parse_run_log(spark, str(tmp_path)).drop("run_id", "logged_at")
    assert to_multiset(parsed_df) == to_multiset(
        [(2, "ERROR", "Status 500", 500, 2), (3, None, "  at fetch", None, 2)]
    )
