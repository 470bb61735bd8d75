"""Tests comparing the generic operators with native windows, native joins and brute force on skewed data."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    dense_rank,
    first,
    lag,
    last,
    lead,
    lit,
    rank,
    sort_array,
    spark_partition_id,
    udf,
    when,
)

from starhatch.operators import copies, graph, itemsets, similarity
from starhatch.operators.graph import connected_components, item_page_rank
from starhatch.operators.itemsets import (
    baskets_by_rarity,
    frequent_pairs,
    frequent_sets,
    count_item_holders,
    materialize_holdings,
)
from starhatch.operators.joins import Lookup, find_hot_keys, salted_join
from starhatch.operators.keyed import get_latest_records, upsert
from starhatch.operators.neighbours import estimate_recall, nearest_neighbours
from starhatch.operators.pivot import collect_pivot_columns
from starhatch.operators.ranking import with_rank_gaps, with_row_gaps
from starhatch.operators.sequences import (
    Ordered,
    first_after,
    last_before,
    last_so_far,
    with_global_row_number,
    sum_after,
    sum_before,
    sum_so_far,
)
from starhatch.operators.shapes import to_spark_type, widen_schema
from starhatch.operators.similarity import find_similar_pairs
from starhatch.operators.vectors import fit_per_feature_regressions, k_means
from starhatch.scratch import materialize
from starhatch.session import scoped_settings
from tests.support import LARGE_DATA_SETTINGS, to_multiset


@pytest.fixture(autouse=True)
def large_data_paths(spark):
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return 600 rows in 6 partitions, where half have key 0 and some have a null key or value."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 11 > 0, row_id % 7)
    return spark.range(600, numPartitions=6).select(
        row_id, key.alias("key"), when(row_id % 97 < 5, row_id % 4).alias("value")
    )


def make_holdings(spark, baskets):
    rows = [(owner, item) for owner, items in enumerate(baskets) for item in items]
    return materialize_holdings(
        spark.createDataFrame(rows, "owner bigint, item bigint")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    lookup_df = spark.range(8).select(
        (col("id") % 5).alias("key"), col("id").alias("payload")
    )
    hot_keys_df = find_hot_keys(skewed, ["key"], rows_per_salt=20)
    assert {0, None} <= {row.key for row in hot_keys_df.collect()}
    assert to_multiset(
        salted_join(skewed, lookup_df, ["key"], hot_keys_df, how)
    ) == to_multiset(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(1200, numPartitions=12).select(
        (col("id") * 0).alias("key")
    )
    joined_df = salted_join(
        duplicates_df,
        spark.range(3).toDF("key"),
        ["key"],
        find_hot_keys(duplicates_df, ["key"], rows_per_salt=100),
    )
    partition_sizes = to_multiset(joined_df.select(spark_partition_id()))
    assert partition_sizes.total() == 1200 and max(partition_sizes.values()) <= 600


@pytest.mark.parametrize(
    "limit, broadcast", [("10MB", True), ("100b", False), ("-1", False)]
)
def test_lookup_broadcasts_only_within_threshold(spark, skewed, limit, broadcast):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        lookup = Lookup.of(spark.range(3).toDF("key"), ["key"])
    assert lookup.is_small == broadcast
    assert lookup.join(skewed).count() == skewed.where("key < 3").count()


def test_shuffled_lookup_evaluates_expensive_input_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def compute_key(row_id):
        udf_calls.add(1)
        return row_id % 5

    df = spark.range(100, numPartitions=2).select(compute_key("id").alias("key"))
    assert (
        Lookup.of(spark.range(3).toDF("key"), ["key"]).join(df, costly=True).count()
        == 60
    )
    assert udf_calls.value == 100


@pytest.mark.parametrize("key", [[], ["key"]])
@pytest.mark.parametrize("cut", ["by_range", "by_counter"])
def test_blockwise_scan_matches_native_windows(skewed, key, cut):
    df = skewed.fillna({"key": -1})
    value = col("value")
    ordered = (
        Ordered.by_range(df, key, ["id"])
        if cut == "by_range"
        else Ordered.by_counter(df, key, "id", 40)
    )
    assert ordered.blocks.where("key = 0").select("_block").distinct().count() > 1
    window = Window.partitionBy(*key).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    window_exprs = {
        sum_so_far: coalesce(F.sum(value).over(window), lit(0)),
        sum_before: coalesce(F.sum(value).over(preceding), lit(0)),
        sum_after: coalesce(F.sum(value).over(following), lit(0)),
        last_so_far: last(value, True).over(window),
        last_before: last(value, True).over(preceding),
        first_after: first(value, True).over(following),
    }
    actual_df = ordered.scan(
        **{scan_fn.__name__: scan_fn(value) for scan_fn in window_exprs}
    ).rows
    assert to_multiset(actual_df) == to_multiset(df.select("*", *window_exprs.values()))


def test_global_row_number_matches_native_row_number(skewed):
    row_number = F.row_number().over(Window.orderBy("key", "id"))
    assert to_multiset(with_global_row_number(skewed, ["key", "id"])) == to_multiset(
        skewed.select(row_number, "*")
    )


def test_row_and_rank_gaps_match_native_windows(spark):
    row_id, count = col("id"), col("n")
    counts_df = spark.range(60).select(
        when(row_id != 9, row_id).alias("key"), (row_id * row_id % 17 * 3).alias("n")
    )
    row_window = Window.orderBy(count.desc(), asc_nulls_last("key"))
    count_window = Window.orderBy("n")
    row_gaps = [
        lag(count).over(row_window) - count,
        count - lead(count).over(row_window),
    ]
    assert to_multiset(with_row_gaps(counts_df, "n", "key")) == to_multiset(
        counts_df.select("*", *row_gaps)
    )
    rank_gaps = [
        dense_rank().over(Window.orderBy(count.desc())),
        rank().over(Window.orderBy(count.desc())),
        F.min(count).over(count_window.rangeBetween(1, Window.unboundedFollowing))
        - count,
        count
        - F.max(count).over(count_window.rangeBetween(Window.unboundedPreceding, -1)),
    ]
    assert to_multiset(with_rank_gaps(counts_df, "n")) == to_multiset(
        counts_df.select("*", *rank_gaps)
    )


def test_get_latest_records_breaks_ties_by_smallest_name(spark):
    df = spark.sql(
        "VALUES (1, 1, 'a'), (1, 2, 'c'), (1, 2, NULL), (1, 2, 'b'), (2, 1, 'a'), (2, 2, NULL)"
    )
    assert to_multiset(
        get_latest_records(df, ["col1"], ["col2"], smallest="col3")
    ) == to_multiset([(1, 2, "b"), (2, 2, None)])


def test_upsert_prefers_incoming_rows_regardless_of_ordering_column(spark):
    existing_df = spark.sql("VALUES (1, 9, 'a'), (2, 9, 'b'), (2, 8, 'x')")
    incoming_df = spark.sql("VALUES (1, 0, NULL), (3, 0, 'c')")
    expected = [(1, 0, None, "replaced"), (2, 9, "b", "kept"), (3, 0, "c", "inserted")]
    assert to_multiset(
        upsert(existing_df, incoming_df, ["col1"], ["col2"])
    ) == to_multiset(expected)


@pytest.mark.parametrize("words", [copies.FILTER_WORDS, 1])
def test_removes_duplicates_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(copies, "FILTER_WORDS", words)
    df = spark.range(1000).union(spark.range(0, 1000, 10))
    candidates_df, _ = copies.find_duplicate_keys(df, ["id"]).split(df)
    assert (candidates_df.count() == 200) == (words > 1)
    assert to_multiset(copies.deduplicate_by_key(df, ["id"])) == to_multiset(
        spark.range(1000)
    )


def test_scan_propagates_state_only_for_block_boundary_keys(spark):
    df = spark.range(6000).withColumn("key", col("id") % 1999)
    ordered = Ordered.by_range(df, ["key"], ["id"]).scan(turn=sum_so_far(lit(1)))
    assert ordered.edges.select("key", "_block").distinct().count() <= 2 * 5
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.withColumn("turn", F.row_number().over(window)).withColumn(
        "last", lag("turn").over(window)
    )
    assert to_multiset(ordered.scan(last=last_before(col("turn"))).rows) == to_multiset(
        expected_df
    )


def test_repeated_joins_shuffle_input_once(spark, skewed):
    lookup = Lookup.of(spark.range(3).toDF("key"), ["key"])
    with lookup.repeatedly(skewed) as join:
        joined_df = join(lookup.table)
        assert to_multiset(joined_df) == to_multiset(skewed.join(lookup.table, "key"))
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_rejects_too_many_pivot_columns(spark):
    with scoped_settings(spark, {"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match="pivotMaxValues"
    ):
        collect_pivot_columns(spark.range(4))


def test_schema_widens_across_documents(spark):
    schema = {}
    for text in (
        '{"n": 1, "a[]": [], "c": 1, "e": null}',
        '{"n": 2.5e-1, "a[]": [true], "c": {"x": 1}, "d": 1e400}',
    ):
        schema = widen_schema(schema, spark.range(1), lit(text), 100)
    assert (
        to_spark_type(schema).simpleString()
        == "struct<a[]:array<boolean>,c:string,e:string,n:decimal(38,2),d:string>"
    )


def make_random_baskets(num_baskets, num_items, max_size):
    rng = random.Random(3)
    return [
        frozenset(rng.sample(range(num_items), rng.randint(1, max_size)))
        for _ in range(num_baskets)
    ]


def reference_frequent_itemsets(baskets, sizes, min_count):
    counts = Counter(
        subset
        for basket in baskets
        for size in sizes
        for subset in combinations(sorted(basket), size)
    )
    return to_multiset(entry for entry in counts.items() if entry[1] >= min_count)


def test_frequent_pairs_count_oversized_baskets_without_expanding_them(spark):
    baskets = [
        *make_random_baskets(150, 200, 9),
        range(200),
        range(0, 200, 2),
        range(100, 190),
        range(110, 195),
    ]
    pairs_df = frequent_pairs(make_holdings(spark, baskets), 3, giant_basket=50)
    actual_df = pairs_df.select(
        sort_array(array("rarer.item", "commoner.item")), "together"
    )
    assert to_multiset(actual_df) == reference_frequent_itemsets(baskets, [2], 3)


def test_ten_oversized_baskets_are_not_expanded(spark, monkeypatch):
    rng = random.Random(5)
    # Every item is in four oversized baskets and one small basket, so all items meet the minimum support.
    basket_ids_by_item = [rng.sample(range(10), 4) for _ in range(300)]
    baskets = [
        [item for item in range(300) if basket_id in basket_ids_by_item[item]]
        for basket_id in range(10)
    ]
    baskets += [range(start, start + 30) for start in range(0, 300, 30)]
    original_expand = itemsets._expanded_pairs
    captured_dfs = []
    monkeypatch.setattr(
        itemsets,
        "_expanded_pairs",
        lambda df, items: captured_dfs.append(df) or original_expand(df, items),
    )
    pairs_df = frequent_pairs(make_holdings(spark, baskets), 5, giant_basket=50)
    actual_df = pairs_df.select(
        sort_array(array("rarer.item", "commoner.item")), "together"
    )
    assert to_multiset(actual_df) == reference_frequent_itemsets(baskets, [2], 5) != {}
    assert captured_dfs[0].count() == 300


def test_frequent_itemsets_match_brute_force(spark):
    baskets = [*make_random_baskets(120, 12, 7), *[range(20, 28)] * 60, range(100)]
    holdings = make_holdings(spark, baskets)
    actual_df = frequent_sets(
        baskets_by_rarity(holdings, count_item_holders(holdings)), 6, 4
    )
    assert to_multiset(actual_df) == reference_frequent_itemsets(baskets, [2, 3, 4], 6)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)])
def test_similar_pairs_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, threshold
):
    for name, value in {
        "CROWDED_BUCKET": 8,
        "AFFORDABLE_PAIRS_PER_ENTRY": 1,
        "TILE": 16,
    }.items():
        monkeypatch.setattr(similarity, name, value)
    baskets = [
        *make_random_baskets(250, 12, 11),
        *[frozenset(range(6))] * 70,
        frozenset([99]),
        frozenset([99]),
    ]
    baskets += [frozenset(range(size)) for size in (40, 50, 70, 900)]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(baskets), 2)
        if Fraction(len(left & right), len(left | right)) >= threshold
    ]
    assert to_multiset(
        find_similar_pairs(make_holdings(spark, baskets), threshold)
    ) == to_multiset(expected)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain_df = spark.range(3000).select("id", col("id") + 1)
    star_df = spark.range(5000, 8000).select("id", lit(-7))
    components_df = connected_components(
        chain_df.union(star_df).union(spark.sql("VALUES (9000, 9001), (9002, 9002)"))
    )
    sizes_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert to_multiset(sizes_df) == to_multiset([(0, 3001), (-7, 3001), (9000, 2)])


@pytest.mark.parametrize("edges_per_task", [graph.EDGES_IN_MEMORY, 100])
def test_components_are_contracted_across_tasks(spark, monkeypatch, edges_per_task):
    original_smallest_neighbours = graph._smallest_neighbours
    task_counts = []

    def record_task_count(edges_df, step):
        # Each task with a non-empty edge partition writes one file, so the file count is the task count.
        task_counts.append(len(edges_df.inputFiles()))
        return original_smallest_neighbours(edges_df, step)

    monkeypatch.setattr(graph, "_smallest_neighbours", record_task_count)
    monkeypatch.setattr(graph, "EDGES_IN_MEMORY", edges_per_task)
    chain_df = spark.range(600).select("id", col("id") + 1)
    star_df = spark.range(5000, 5600).select("id", lit(-7))
    sizes_df = (
        connected_components(chain_df.union(star_df))
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert to_multiset(sizes_df.drop("component")) == to_multiset([(0, 601), (-7, 601)])
    assert task_counts[0] >= max(
        spark.sparkContext.defaultParallelism, 1200 // edges_per_task
    )


@pytest.mark.parametrize("iterations", [0, 1, 2])
def test_page_rank_matches_brute_force(spark, iterations):
    baskets = make_random_baskets(20, 8, 5)
    adjacency = np.zeros((28, 28))
    for owner, items in enumerate(baskets):
        adjacency[8 + owner, list(items)] = adjacency[list(items), 8 + owner] = 1
    scores = np.ones(28)
    for _ in range(iterations):
        scores = 0.2 + 0.8 * adjacency @ (scores / adjacency.sum(axis=0))
    actual = (
        item_page_rank(make_holdings(spark, baskets), iterations, 0.8)
        .orderBy("item")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(scores[:8])


@pytest.mark.parametrize("count", [1, 2, 4])
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark, count):
    points_df = spark.range(count).withColumn(
        "vector", array(col("id") * 1.0, col("id") * 1.0)
    )
    expected = [
        (a, b, math.sqrt(2) * abs(a - b))
        for a in range(count)
        for b in range(count)
        if a != b
    ]
    assert to_multiset(
        nearest_neighbours(points_df, 5).drop("position")
    ) == to_multiset(expected)


def test_estimated_recall_matches_brute_force(spark):
    vectors = np.random.default_rng(0).integers(0, 9, (300, 5)).astype(float)
    points_df = materialize(
        spark.createDataFrame(
            list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
        )
    )
    neighbours_df = materialize(
        nearest_neighbours(points_df, 3, block_points=16, curves=1)
    )
    kth_distances = np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2))[:, 3]
    recall = np.mean(
        [row.distance <= kth_distances[row.id] for row in neighbours_df.collect()]
    )
    assert 0 < recall < 0.9
    assert estimate_recall(points_df, neighbours_df, 3, probes=300) == pytest.approx(
        recall
    )
    assert (
        estimate_recall(points_df.limit(0), neighbours_df.limit(0), 3, probes=300) == 1
    )


def test_regression_recovers_exact_linear_coefficients(spark):
    features = [[2.0 * x + 3 if x % 10 else None, float(x), 1.0] for x in range(100)]
    df = spark.createDataFrame(
        pd.DataFrame({"features": features}), "features array<double>"
    )
    assert fit_per_feature_regressions(df, targets=1, width=3, penalty=1e-9)[
        0
    ] == pytest.approx([0, 2, 3])


@pytest.mark.parametrize(
    "k, expected", [(3, [0.5, 100.5, 200.5]), (9, [0, 1, 100, 101, 200, 201])]
)
def test_k_means_adds_clusters_missing_from_initial_assignment(spark, k, expected):
    points_df = spark.range(60).select(
        array(col("id") % 3 * 100.0 + col("id") % 2).alias("vector")
    )
    assert (
        sorted(centroid for (centroid,) in k_means(points_df, 1, k, lit(0), 0.01))
        == expected
    )
