"""Tests for shard assignment and rebalancing using virtual slots."""

import random
import zlib
from collections import Counter

from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from starhatch.llm import jobs
from starhatch.llm.sharding import (
    SlotMapStore,
    assign_shards,
    balance_shards,
    find_moved_records,
    rebalance,
    record_size,
    with_positions,
)
from starhatch.session import scoped_settings
from tests.llm.corpus import make_corpus_df, make_edge_case_rows
from tests.support import LARGE_DATA_SETTINGS


def compute_shard_loads(sizes, shards):
    loads = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        loads[shard] += size
    return loads


def test_sharding_job_has_balanced_shards_contiguous_slots_and_no_python_udfs(
    spark, catalog_dir
):
    texts = {
        row.doc_id: row.text.encode()
        for row in jobs.read_corpus_table(spark, catalog_dir).collect()
    }
    result_df = jobs.document_shards(spark, catalog_dir)
    rows = result_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    loads = compute_shard_loads([row.size for row in rows], [row.shard for row in rows])
    assert sorted(loads) == list(range(40)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, i) for shard in counts for i in range(counts[shard])
    }
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_adding_or_removing_shard_minimizes_slot_movement():
    rng = random.Random(0)
    sizes = [rng.randrange(500, 1500) for _ in range(4096)]
    initial = balance_shards(sizes, 10)
    scaled_out = balance_shards(sizes, 11, initial)
    scaled_in = balance_shards(sizes, 9, initial)
    assert {new for old, new in zip(initial, scaled_out) if old != new} == {10}
    assert {old for old, new in zip(initial, scaled_in) if old != new} == {9}
    for shards in (scaled_out, scaled_in):
        assert max(compute_shard_loads(sizes, shards).values()) < 1.021 * min(
            compute_shard_loads(sizes, shards).values()
        )


def test_oversized_slot_gets_dedicated_shard():
    sizes = [50_000] + [100] * 1000
    shards = balance_shards(sizes, 5, balance_shards([100] * 1001, 5))
    assert sorted(compute_shard_loads(sizes, shards).values()) == [25_000] * 4 + [
        50_000
    ]


def test_hot_key_row_numbering_is_distributed_across_partitions(spark, tmp_path):
    docs_df = (
        spark.range(3000)
        .toDF("doc_id")
        .withColumn("source", greatest(col("doc_id") - 2000, lit(0)))
    )
    slot_map = rebalance(
        docs_df, SlotMapStore(spark, str(tmp_path)), 3, lit(1), "source", n_slots=512
    )
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        sharded_df = with_positions(
            assign_shards(docs_df, slot_map, "source"), slot_map
        )
        rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.position) for row in rows} == {
        (shard, i) for shard in counts for i in range(counts[shard])
    }
    assert len(rows) == 3000 and max(Counter(row.task for row in rows).values()) < 1000


def test_documents_with_null_ids_are_distributed_evenly(spark, tmp_path):
    make_corpus_df(spark, [(None, f"text {i:04}") for i in range(2000)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    counts = Counter(
        row.shard for row in jobs.document_shards(spark, str(tmp_path)).collect()
    )
    assert counts == dict.fromkeys(range(40), 50)


def test_rebalance_writes_new_version_only_when_slot_map_changes(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    size_expr = record_size("text")
    docs_df = make_corpus_df(
        spark, [(doc_id, "x" * (doc_id % 50)) for doc_id in range(2000)]
    )
    initial_map = rebalance(docs_df, store, 4, size_expr, n_slots=512)
    assert rebalance(docs_df, store, 4, size_expr) == initial_map
    (tmp_path / "version=2").mkdir()
    scaled_out_map = rebalance(docs_df, store, 5, size_expr)
    assert (store.versions(), store.read(), store.read(1)) == (
        [1, 3],
        scaled_out_map,
        initial_map,
    )
    moved_rows = find_moved_records(docs_df, initial_map, scaled_out_map).collect()
    assert {row.shard for row in moved_rows} == {4} and 300 < len(moved_rows) < 500


def test_sharding_handles_edge_case_rows_and_empty_tables(spark, tmp_path):
    for name, rows in (("odd", make_edge_case_rows()), ("empty", [])):
        docs_df = make_corpus_df(
            spark,
            [(*row, "old") for row in rows],
            "doc_id bigint, text string, shard string",
        )
        slot_map = rebalance(
            docs_df, SlotMapStore(spark, str(tmp_path / name)), 3, record_size("text")
        )
        sharded_rows = with_positions(
            assign_shards(docs_df, slot_map), slot_map
        ).collect()
        assert set(slot_map.shards) == {0, 1, 2}
        assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
        assert len({(row.shard, row.position) for row in sharded_rows}) == len(rows)
