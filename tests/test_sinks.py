"""Tests for table writes, logs and upserts, focusing on recovery from interrupted writes."""

from functools import partial
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, lit

from starhatch.folders import glob_paths
from starhatch.scratch import materialize, get_checkpoint_dir, short_lived_scratch
from starhatch.session import together
from tests.support import to_multiset, stopped_while_writing, read_text_lines


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_replace_preserves_existing_data(spark, lake):
    table = lake.table("numbers", "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(9).select((9 / (col("id") - 8)).alias("id")))
    with stopped_while_writing("numbers"):
        table.replace(spark.range(9))
    assert ids(table.read()) == [0, 1]
    table.replace(table.read().filter("id > 0"))
    assert ids(table.read()) == [1]


def test_tagged_append_is_idempotent(spark, lake):
    table = lake.table("numbers", "id bigint")
    assert ids(table.read()) == []
    with stopped_while_writing("numbers"):
        table.append(spark.range(2), "batch0")
    for tag in ("batch0", "batch0", "batch1"):
        table.append(spark.range(2), tag)
    assert ids(table.read()) == [0, 0, 1, 1]
    assert ids(table.unseen(spark.range(1, 4), ["id"])) == [2, 3]
    assert table.unseen(spark.range(2), ["id"]) is None


def test_concurrent_writers_do_not_lose_log_lines(spark, lake):
    journal = lake.journal()
    together(
        spark,
        *(
            partial(journal.record, "INFO", f"worker {worker_id}")
            for worker_id in range(6)
        ),
    )
    assert sorted(int(line[-1]) for line in read_text_lines(journal.text)) == list(
        range(6)
    )


def test_declared_schema_is_enforced(spark, lake):
    table = lake.table("numbers", "id bigint")
    assert table.replace(spark.sql("SELECT '7' AS id, 1 AS extra")).dtypes == [
        ("id", "bigint")
    ]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.replace(spark.sql("SELECT 'seven' AS id"))


@pytest.mark.parametrize("stop_at", ["ledgers/notes.log", "lake/notes.log"])
def test_lines_are_logged_exactly_once_after_interrupted_write(spark, lake, stop_at):
    log = lake.line_log("notes.log", lake.text("notes.log"))
    lines_df = spark.range(4).withColumn("line", lit("the same text"))
    log.append_once(lines_df.limit(1), ["id"])
    with stopped_while_writing(stop_at):
        log.append_once(lines_df, ["id"])
    log.append_once(lines_df, ["id"])
    assert read_text_lines(log.text) == ["the same text"] * 4


def test_upserts_handle_batch_replay_and_compaction(spark, lake):
    table = lake.keyed_table(
        "state", "id bigint, batch bigint", ["id"], indexed_by=["id"]
    )
    table.compact_after, table.bucket_rows = 3, 2
    expected = {}
    for batch_id in range(4):
        updates_df = spark.range(batch_id, batch_id + 3).withColumn(
            "batch", lit(batch_id)
        )
        deletes_df = spark.range(batch_id - 2)
        for _ in range(2):
            assert to_multiset(table.before(batch_id)) == to_multiset(expected.items())
            table.upsert(updates_df, batch_id, deletes_df)
        expected = {
            key: value for key, value in expected.items() if key >= batch_id - 2
        }
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert ids(table.before(4, spark.range(3))) == [1, 2]
    assert [write.tag[0] for write in table.changes.current_writes()] == [
        "1",
        "1",
        "0",
        "0",
    ]


@pytest.mark.parametrize("stored_rows", [3_000, 30_000])
def test_sparse_key_lookup_scan_is_bounded_regardless_of_table_size(
    spark, lake, stored_rows
):
    table = lake.keyed_table("state", "id bigint", ["id"], indexed_by=["id"])
    table.bucket_rows = 500
    table.upsert(spark.range(stored_rows), 0)
    matched_df = table.before(1, spark.range(0, stored_rows, stored_rows - 1))
    assert ids(matched_df) == [0, stored_rows - 1]
    assert (
        spark.read.parquet(
            *(path for path in matched_df.inputFiles() if "/state/" in path)
        ).count()
        <= 2 * 550
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_scratch_removes_only_its_own_files(spark):
    before_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (scoped_df,) = together(spark, lambda: materialize(spark.range(3)))
        assert scoped_df.count() == 3
    after_df = materialize(spark.range(3))
    assert not any(glob_paths(spark, path) for path in scoped_df.inputFiles())
    assert before_df.count() == after_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
