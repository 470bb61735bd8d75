"""Tests for jobs with no reference SQL: compare approximations with exact results and models with holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from starhatch.plans import kinship, learning, moves, ratings, traffic
from starhatch.schemas import FACT_COLUMNS
from tests import awkward
from tests.support import to_multiset, query, query_expected_rows, write_tables


@pytest.fixture(params=["catalog_dir", "large_catalog_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_catalog_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def group_members_by_key(data_dir, key_col, member_col):
    """Map each non-null `key_col` value in the fact table to its set of non-null `member_col` values."""
    sql = f"SELECT DISTINCT {key_col}, {member_col} FROM fact_table WHERE creature_id IS NOT NULL AND {key_col} IS NOT NULL"
    groups = defaultdict(set)
    for key, value in query(data_dir, sql).fetchall():
        groups[key] |= {value} - {None}
    return groups


def query_stat_values(data_dir):
    sql = """
        SELECT creature_id, stat_id, max(stat_value)
        FROM (SELECT DISTINCT creature_id, d.stat_id FROM fact_table, dim_stat AS d)
        LEFT JOIN fact_table USING (creature_id, stat_id)
        WHERE creature_id IS NOT NULL AND stat_id IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    return {
        (creature, stat): value
        for creature, stat, value in query(data_dir, sql).fetchall()
    }


def query_stat_vectors(data_dir):
    vectors = defaultdict(list)
    for (creature, _), value in query_stat_values(data_dir).items():
        vectors[creature].append(value)
    return {
        creature: np.array(vector, float)
        for creature, vector in vectors.items()
        if None not in vector
    }


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_move_popularity_estimates_are_within_tolerance(spark, any_dir):
    creatures, species = (
        group_members_by_key(any_dir, "move_id", column)
        for column in ("creature_id", "species_id")
    )
    rows = moves.approx_move_popularity(spark, any_dir).collect()
    assert sorted(row.move_id for row in rows) == sorted(creatures)
    assert all(
        is_close(row.approx_creatures, len(creatures[row.move_id])) for row in rows
    )
    assert all(is_close(row.approx_species, len(species[row.move_id])) for row in rows)


def test_rating_quantiles_are_within_rank_tolerance(spark, any_dir):
    generations = group_members_by_key(any_dir, "creature_id", "generation_id")
    groups = defaultdict(list)
    for creature, rating, *_ in sorted(
        query_expected_rows("rating_ranks", any_dir), key=lambda row: row[1]
    ):
        for generation in (None, *generations[creature]):
            groups[generation].append(rating)
    rows = ratings.approx_rating_quantiles(spark, any_dir).collect()
    expected = [
        (key, percentile, len(group))
        for key, group in groups.items()
        for percentile in ratings.PERCENTILES
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    for generation, percentile, size, rating in rows:
        lower_rank = bisect_left(groups[generation], rating)
        upper_rank = bisect_right(groups[generation], rating)
        assert lower_rank < upper_rank
        assert (
            upper_rank >= (percentile / 100 - 0.005) * size - 1
            and lower_rank <= (percentile / 100 + 0.005) * size + 1
        )


def test_fetch_reach_estimates_are_within_tolerance(spark, any_dir):
    sql = """
        SELECT CAST(fetched_at AS DATE), count(DISTINCT response_id), list(url)
        FROM api_responses WHERE status = 200 GROUP BY ALL
    """
    daily_rows = query(any_dir, sql).fetchall()
    rows = traffic.approx_rolling_fetch_reach(spark, any_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        daily_row[:2] for daily_row in daily_rows
    )
    for row in rows:
        for estimate, window_days in (
            (row.urls_day, 1),
            (row.urls_week, 7),
            (row.urls_total, 9999),
        ):
            urls = {
                url
                for day, _, day_urls in daily_rows
                if row.day - timedelta(window_days) < day <= row.day
                for url in day_urls
            }
            assert is_close(estimate, len(urls))


def test_families_match_brute_force_connected_components(spark, any_dir):
    species = group_members_by_key(any_dir, "creature_id", "species_id")
    rare_move_groups = [
        group
        for group in group_members_by_key(any_dir, "move_id", "creature_id").values()
        if len(group) <= 3
    ]
    families = {creature: {creature} for creature in species}
    for linked_creatures in [
        *group_members_by_key(any_dir, "species_id", "creature_id").values(),
        *rare_move_groups,
    ]:
        family = set().union(*(families[creature] for creature in linked_creatures))
        families.update(dict.fromkeys(family, family))
    expected = [
        (
            creature,
            min(family),
            len(family),
            len(set().union(*map(species.get, family))),
        )
        for creature, family in families.items()
    ]
    assert to_multiset(kinship.creature_families(spark, any_dir)) == to_multiset(
        expected
    )


def test_approximate_nearest_neighbours_are_within_distance_tolerance(spark, any_dir):
    vectors = query_stat_vectors(any_dir)
    neighbours_by_creature = defaultdict(list)
    for creature, rank, neighbour, distance in sorted(
        kinship.nearest_stat_profiles(spark, any_dir).collect()
    ):
        neighbours_by_creature[creature].append((distance, neighbour))
        assert rank == len(neighbours_by_creature[creature]) and neighbour != creature
        assert math.isclose(distance, math.dist(vectors[creature], vectors[neighbour]))
    assert neighbours_by_creature.keys() == vectors.keys()
    stat_matrix = np.array(list(vectors.values()))
    n_within_tolerance = 0
    for creature, neighbours in neighbours_by_creature.items():
        assert len(neighbours) == 5 and neighbours == sorted(set(neighbours))
        kth_distance = np.partition(
            np.linalg.norm(stat_matrix - vectors[creature], axis=1), 5
        )[5]
        n_within_tolerance += sum(
            distance <= 1.1 * kth_distance for distance, _ in neighbours
        )
    assert n_within_tolerance >= 0.95 * 5 * len(neighbours_by_creature)


def test_nearest_neighbour_recall_is_logged_when_requested(
    spark, large_catalog_dir, caplog
):
    with caplog.at_level("INFO", "starhatch"):
        kinship.nearest_stat_profiles(spark, large_catalog_dir, recall_probes=200)
    (recall,) = next(
        record.args for record in caplog.records if record.name == kinship.__name__
    )
    assert 0.9 <= recall <= 1


def test_archetype_inertia_does_not_exceed_highest_stat_baseline(spark, any_dir):
    vectors = query_stat_vectors(any_dir)
    rows = learning.stat_archetypes(spark, any_dir).collect()
    centroids = dict({(row.archetype, tuple(row.centre)) for row in rows})
    assert sorted(row.creature_id for row in rows) == sorted(vectors) and sorted(
        centroids
    ) == list(range(6))
    for row in rows:
        vector = vectors[row.creature_id]
        assert math.isclose(row.distance, math.dist(vector, centroids[row.archetype]))
        assert math.isclose(
            row.distance,
            min(math.dist(vector, centroid) for centroid in centroids.values()),
        )
    stat_matrix = np.array(list(vectors.values()))
    groups = [
        stat_matrix[stat_matrix.argmax(axis=1) == top_stat]
        for top_stat in set(stat_matrix.argmax(axis=1))
    ]
    assert sum(row.distance**2 for row in rows) <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in groups
    )


def test_type_predictions_beat_majority_class_baseline(spark, realistic_dir):
    types = group_members_by_key(realistic_dir, "creature_id", "type_id")
    labels = {
        creature: min(type_ids)
        for creature, type_ids in types.items()
        if len(type_ids) == 1
    }
    train_label_counts = Counter(
        label for creature, label in labels.items() if creature % 5
    )
    test_rows = [
        (creature, "test", label)
        for creature, label in labels.items()
        if creature % 5 == 0
    ]
    untyped_rows = [
        (creature, "untyped", None)
        for creature, type_ids in types.items()
        if not type_ids
    ]
    rows = learning.predict_creature_type(spark, realistic_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(test_rows + untyped_rows)
    assert all(row.predicted_type_id in train_label_counts for row in rows)
    model_correct = sum(row.predicted_type_id == row.actual_type_id for row in rows)
    baseline_correct = sum(
        label == train_label_counts.most_common(1)[0][0] for _, _, label in test_rows
    )
    assert model_correct - baseline_correct >= 0.3 * len(test_rows)


def test_move_recommendations_beat_popularity_baseline(spark, realistic_dir):
    all_moves = group_members_by_key(realistic_dir, "creature_id", "move_id")
    train_moves = {
        creature: {move for move in move_ids if (creature + move) % 10}
        for creature, move_ids in all_moves.items()
    }
    train_moves = {
        creature: move_ids for creature, move_ids in train_moves.items() if move_ids
    }
    move_counts = Counter(
        move for move_ids in train_moves.values() for move in move_ids
    )
    recommendations = defaultdict(dict)
    for creature, rank, move, score in sorted(
        learning.recommend_moves(spark, realistic_dir).collect()
    ):
        assert move in move_counts and move not in train_moves[creature]
        assert score <= min(recommendations[creature].values(), default=math.inf)
        recommendations[creature][move] = score
        assert rank == len(recommendations[creature])
    assert {
        creature: len(scores) for creature, scores in recommendations.items()
    } == dict.fromkeys(train_moves, 10)

    moves_by_popularity = sorted(
        move_counts, key=lambda move: (-move_counts[move], move)
    )
    model_hits = sum(
        len(all_moves[creature] & scores.keys())
        for creature, scores in recommendations.items()
    )
    baseline_hits = sum(
        len(
            all_moves[creature].intersection(
                [move for move in moves_by_popularity if move not in move_ids][:10]
            )
        )
        for creature, move_ids in train_moves.items()
    )
    assert model_hits >= 1.2 * baseline_hits


def test_stat_imputation_beats_mean_baseline(spark, realistic_dir):
    stat_values = query_stat_values(realistic_dir)
    targets = {
        key: value
        for key, value in stat_values.items()
        if value is None or sum(key) % 20 == 0
    }
    rows = learning.impute_stat_values(spark, realistic_dir).collect()
    expected = [
        (*key, "missing" if value is None else "hidden", value)
        for key, value in targets.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    train_values = defaultdict(list)
    for key in stat_values.keys() - targets.keys():
        train_values[key[1]].append(stat_values[key])
    holdout_rows = [row for row in rows if row.kind == "hidden"]
    error = math.hypot(*(row.estimate - row.actual for row in holdout_rows))
    assert error <= 0.8 * math.hypot(
        *(np.mean(train_values[row.stat_id]) - row.actual for row in holdout_rows)
    )


def test_stat_imputation_uses_all_types_at_high_cardinality(spark, tmp_path):
    rng = np.random.default_rng(0)
    type_means = rng.integers(20, 200, (120, 6))
    fact_rows = [
        (
            creature,
            None,
            None,
            None,
            int(type_id),
            None,
            None,
            stat,
            int(type_means[type_id, stat] + rng.integers(-5, 6)),
        )
        for creature, type_id in enumerate(rng.integers(0, 120, 3000))
        for stat in range(6)
    ]
    data_dir = write_tables(
        tmp_path, fact_table=fact_rows, dim_stat=[(stat, "") for stat in range(6)]
    )
    rows = learning.impute_stat_values(spark, data_dir).collect()
    error = math.hypot(*(row.estimate - row.actual for row in rows))
    assert error <= 0.2 * math.hypot(
        *(type_means[:, row.stat_id].mean() - row.actual for row in rows)
    )


def _with_other_type(row):
    return (
        {"type_id": row["type_id"] + 50}
        if row["type_id"] and row["creature_id"] % 5 == 0
        else {}
    )


def _with_other_value(row):
    is_holdout = (
        row["stat_id"]
        and row["stat_value"]
        and (row["creature_id"] + row["stat_id"]) % 20 == 0
    )
    return {"stat_value": 9999} if is_holdout else {}


def _with_other_move(row):
    is_holdout = row["move_id"] and (row["creature_id"] + row["move_id"]) % 10 == 0
    return {"move_id": row["move_id"] + 10} if is_holdout else {}


@pytest.mark.parametrize(
    "job, changes",
    [
        (learning.predict_creature_type, _with_other_type),
        (learning.impute_stat_values, _with_other_value),
        (learning.recommend_moves, _with_other_move),
    ],
)
def test_holdout_values_and_duplicates_do_not_affect_predictions(
    spark, awkward_dir, tmp_path, job, changes
):
    rows = [
        dict(zip(FACT_COLUMNS, row)) for row in awkward.tables()["fact_table"] if row[0]
    ]
    altered_rows = {tuple({**row, **changes(row)}.values()) for row in rows}
    altered_dir = write_tables(
        tmp_path, fact_table=altered_rows, dim_stat=awkward.tables()["dim_stat"]
    )
    before, after = (
        to_multiset(job(spark, data_dir).drop("actual", "actual_type_id"))
        for data_dir in (awkward_dir, altered_dir)
    )
    assert any(map(changes, rows)) and before and before == after
    assert all(row[-1] is not None for row in before)
