"""Tests for the history, type, audit and landing jobs on small inputs with hand-computed results."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import xxhash64

from starhatch.jobs import discover_jobs
from starhatch.plans import fetch, kinship, landing
from tests.awkward import API_BASE_URL
from tests.support import to_multiset, read_text_lines, write_tables

# Creature 1 had type clay through generation 2 and now has types ash and bog. Creature 2 has duplicate rows,
# and creature 3 has an incomplete fan-out.
FACT = [
    (1, 1, 1, 1, 1, 3, 2, 1, 10),
    (1, 1, 1, 1, 2, 3, 2, 1, 10),
    *[(2, 1, 1, 1, 1, None, None, 1, 5)] * 2,
    (3, 1, 1, 1, 1, None, None, 1, 7),
    (3, 1, 1, 9, 1, None, None, 1, 8),
]


def january(day):
    return datetime(2024, 1, day)


def staged(day, creature_id, type_id, base_stat, user="ann"):
    record = {
        "name": "imp",
        "types": [{"id": type_id}],
        "moves": [{"id": 1}],
        "stats": [{"id": 1, "base_stat": base_stat}],
    }
    return day, "creature", json.dumps({creature_id: record}), january(day), user


def make_move_listing(run_id, reported_count, **move_ids_by_name):
    results = [
        {"name": name, "url": f"{API_BASE_URL}/move/{move_id}/"}
        for name, move_id in move_ids_by_name.items()
    ]
    return (
        run_id,
        run_id,
        f"{API_BASE_URL}/move/?section=1",
        january(run_id),
        200,
        json.dumps({"count": reported_count, "results": results}),
    )


EXPECTED = {
    "creature_change_feed": [
        (1, "changed", [], [], [], [2], 10, 10),
        (2, "same", [], [], [], [], 5, 5),
        (4, "new", [1], [], [2], [], None, None),
    ],
    "creature_version_history": [
        (1, 1, "imp", None, [1], 1, 2, january(1), january(9)),
        (1, 2, "imp", None, [2], 1, 1, january(9), january(23)),
        (1, 3, "imp", None, [1], 1, 1, january(23), None),
        (2, 1, "imp", None, [1], 1, 1, january(3), None),
        (4, 1, "imp", None, [2], 1, 1, january(10), None),
    ],
    "weekly_type_popularity": [
        (date(2024, 1, 1), 1, 2, None),
        (date(2024, 1, 8), 1, 1, -1),
        (date(2024, 1, 8), 2, 2, 2),
        (date(2024, 1, 22), 1, 2, 1),
        (date(2024, 1, 22), 2, 1, -1),
    ],
    "listing_changes": [
        (2, 2, "move", 1, "renamed", "dig", "burrow"),
        (2, 3, "move", 1, "removed", "fly", None),
        (2, 4, "move", 1, "added", None, "swim"),
    ],
    "type_validity_periods": [
        (1, 1, 3, 1, 2),
        (1, 2, 1, 3, None),
        (1, 2, 2, 3, None),
        (2, 1, 1, 1, None),
        (3, 1, 1, 1, None),
    ],
    "type_transitions": [(3, 1, "clay", "ash", 1), (3, 2, "clay", "bog", 1)],
    "type_combination_popularity": [([1], 2, 1, None, 1), ([1, 2], 1, 2, 1, None)],
    "audit_dimension_keys": [
        ("type", 3, 2, 2, "conflict"),
        ("move", 1, 2, 1, "repeat"),
        ("stat", None, 1, 1, "null_key"),
    ],
    "audit_fact_orphans": [
        ("move", 9, "missing", 1, 1),
        ("generation", 2, "missing", 2, 1),
        ("species", 2, "unused", 0, 0),
    ],
    "audit_fact_fanout": [
        (1, 2, 2, 2, "ok"),
        (2, 2, 1, 1, "repeated"),
        (3, 2, 2, 4, "incomplete"),
    ],
    "audit_listing_completeness": [
        (1, "move", 3, 3, 3, "complete"),
        (2, "move", 4, 3, 3, "short"),
    ],
    "audit_staged_casts": [(10, "4", "stats.base_stat", 1)],
    "audit_repeated_loads": [
        (2, "creature", 1, 2, 86_400, False),
        (23, "creature", 1, 3, 22 * 86_400, True),
    ],
    "identical_movesets": [(1, 1, 2, 1, 1), (2, 1, 2, 1, 1)],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        fact_table=FACT,
        staged_documents=[
            staged(1, 1, 1, 10),
            staged(2, 1, 1, 10, user="bea"),
            staged(3, 2, 1, 5),
            staged(9, 1, 2, 10),
            staged(10, 4, 2, "many"),
            staged(23, 1, 1, 10),
        ],
        api_listings=[
            make_move_listing(1, 3, bite=1, dig=2, fly=3),
            make_move_listing(2, 4, bite=1, burrow=2, swim=4),
        ],
        dim_creature=[(1, "a"), (2, "b"), (3, "c")],
        dim_species=[(1, "s"), (2, "t")],
        dim_generation=[(1, "first")],
        dim_type=[(1, "ash"), (2, "bog"), (3, "clay"), (3, "loam")],
        dim_move=[(1, "bite"), (1, "bite")],
        dim_stat=[(1, "vigor"), (None, "haste")],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, worked_dir, name):
    assert to_multiset(discover_jobs()[name](spark, worked_dir)) == to_multiset(
        EXPECTED[name]
    )


def test_extreme_numeric_literals_are_preserved(spark, lake, tmp_path):
    record = f'{{"id":1,"stats":[{"1234567890" * 4},1e400,0.10]}}'
    document = f'{{"2":{record}}}'
    data_dir = write_tables(
        tmp_path,
        api_responses=[(1, 1, f"{API_BASE_URL}/creature/1/", january(1), 200, record)],
        staged_documents=[(1, "creature", document, january(1), "ann")],
        landing_files=[(1, "lake://b/p/1/creature.json", january(1), f"[{document}]")],
    )
    assert fetch.project_record_keys(spark, data_dir).first().record == record
    assert landing.pack_keyed_documents(spark, data_dir).first().document == document
    landing.upsert_landed_creatures(spark, data_dir, lake.root)
    assert document in read_text_lines(lake.feed("creature"))


def test_identical_movesets_handles_xor_hash_collisions(spark, tmp_path):
    # Use Gaussian elimination to find moves whose hashes XOR to 0; the extra parity bit forces an even move count.
    basis = {}
    for move_id, hash_bits in spark.range(66).select("id", xxhash64("id")).collect():
        hash_bits, move_ids = hash_bits % (1 << 64) | 1 << 64, {move_id}
        while hash_bits.bit_length() in basis:
            basis_bits, basis_move_ids = basis[hash_bits.bit_length()]
            hash_bits, move_ids = hash_bits ^ basis_bits, move_ids ^ basis_move_ids
        if not hash_bits:
            break
        basis[hash_bits.bit_length()] = hash_bits, move_ids
    movesets = {
        1: sorted(move_ids)[::2],
        2: sorted(move_ids)[1::2],
        3: sorted(move_ids)[1::2],
    }
    fact_rows = [
        (creature_id, 1, 1, move_id, 1, None, None, 1, 5)
        for creature_id, moveset in movesets.items()
        for move_id in moveset
    ]
    groups_df = kinship.identical_movesets(
        spark, write_tables(tmp_path, fact_table=fact_rows)
    )
    assert to_multiset(groups_df) == to_multiset(
        [(creature_id, 2, 2, len(move_ids) // 2, 1) for creature_id in (2, 3)]
    )
