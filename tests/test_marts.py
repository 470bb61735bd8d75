"""Tests for building, publishing and exporting the four marts, using a small catalog with hand-computed results."""

import csv
import io
from itertools import product

import pytest

from starhatch.plans import marts
from starhatch.schemas import MARTS
from starhatch.session import scoped_settings
from starhatch.sinks.lake import MART_DATABASE_SETTING
from starhatch.views import create_input_views
from tests.awkward import NAMES
from tests.support import to_multiset, read_text_lines, write_tables

# Creature ID -> (species, generation, moves, types, [(past type, last generation)], [(stat, value)]).
CREATURES = {
    1: (1, 1, [1, 2], [1, 2], [(3, 1)], [(1, 10), (2, 20)]),
    2: (2, 1, [1], [1], [(2, 2)], [(1, 5), (2, 5)]),
    3: (3, 2, [None], [2], [(None, None)], [(1, 7), (2, 1)]),
    4: (3, 2, [1, 2], [None], [(None, None)], [(None, None)]),
    5: (2, 1, [2], [1], [(1, 3)], [(1, 10), (2, 20)]),
}
SPECIES_WITHOUT_CREATURES = (None, None, 3, *[None] * 6)

EXPECTED = {
    "type_popularity": [
        ("ash", 3, None, 1),
        ("bog", 2, 1, 1),
        (None, 1, 1, 1),
        ("clay", 0, 1, None),
        ("dew", 0, 1, None),
    ],
    "move_popularity": [
        (1, "bite", 3, None, 0),
        (2, "dig", 3, 0, 2),
        (None, None, 1, 2, 1),
    ],
    "creature_rating": [
        (4, "delta", None),
        (None, None, None),
        (1, "alpha", 30),
        (5, "eps", 30),
        (2, "beta", 10),
        (3, "gamma", 8),
    ],
    "type_generation_matrix": [("ash", 1, 1, 1), ("bog", 1, 2, 0)],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    fact_rows = [
        (creature_id, species_id, generation_id, move_id, type_id, *past_type, *stat)
        for creature_id, (
            species_id,
            generation_id,
            *attribute_lists,
        ) in CREATURES.items()
        for move_id, type_id, past_type, stat in product(*attribute_lists)
    ]
    return write_tables(
        tmp_path_factory.mktemp("small"),
        fact_table=[*fact_rows, SPECIES_WITHOUT_CREATURES],
        dim_creature=enumerate(["alpha", "beta", "gamma", "delta", "eps"], 1),
        dim_generation=enumerate(["first", "second", "it's third"], 1),
        dim_type=enumerate(["ash", "bog", "clay", "dew"], 1),
        dim_move=enumerate(["bite", "dig", "unused"], 1),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_mart_overwrites_previous_run_and_publishes_sorted_view(
    spark, lake, awkward_dir, small_dir, name
):
    for data_dir in (awkward_dir, small_dir):
        getattr(marts, name)(spark, data_dir, lake.root)
    assert spark.table(name).collect() == EXPECTED[name]
    assert to_multiset(lake.mart(name).read()) == to_multiset(EXPECTED[name])


def test_type_mart_rank_gaps_match_known_values(spark):
    # Creature counts for twenty types, and the expected gap from each to the next lower distinct count.
    counts = [
        164,
        137,
        131,
        125,
        123,
        96,
        92,
        89,
        88,
        85,
        83,
        79,
        78,
        78,
        77,
        73,
        72,
        58,
        0,
        0,
    ]
    expected_gaps = [
        27,
        6,
        6,
        2,
        27,
        4,
        3,
        1,
        3,
        2,
        4,
        1,
        1,
        1,
        4,
        1,
        14,
        58,
        None,
        None,
    ]
    counts_df = spark.createDataFrame(
        enumerate(counts), "type_name string, creature_count bigint"
    )
    assert to_multiset(
        marts.build_type_mart(counts_df).select("creature_count", "prev_diff")
    ) == to_multiset(zip(counts, expected_gaps))


def test_move_mart_row_gaps_match_known_values(spark):
    # Creature counts for the top thirteen moves, and the expected gaps between adjacent rows.
    counts = [1070, 1070, 1068, 1067, 1065, 1064, 1061, 954, 950, 944, 944, 944, 942]
    expected_gaps = [0, 2, 1, 2, 1, 3, 107, 4, 6, 0, 0, 2]
    counts_df = spark.createDataFrame(
        enumerate(counts), "move_id bigint, creature_count bigint"
    )
    assert to_multiset(marts.move_mart(counts_df)) == to_multiset(
        zip(range(13), counts, [None, *expected_gaps], [*expected_gaps, None])
    )


def test_mart_can_be_published_to_a_database(spark, lake, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS data_marts")
    with scoped_settings(spark, {MART_DATABASE_SETTING: "data_marts"}):
        marts.creature_rating(spark, small_dir, lake.root)
    assert (
        spark.newSession().table("data_marts.creature_rating").collect()
        == EXPECTED["creature_rating"]
    )


def test_matrix_matches_dynamic_sql_pivot(spark, lake, small_dir):
    create_input_views(spark, small_dir)
    marts.dated_creature_types(spark, small_dir).createOrReplaceTempView("dated")
    sql_pivot_df = spark.sql("""
        BEGIN
            DECLARE headers STRING;
            SET headers = (
                SELECT listagg(quote(generation_name), ', ') WITHIN GROUP (ORDER BY generation_id) FROM dim_generation
            );
            EXECUTE IMMEDIATE '
                SELECT * FROM (
                    SELECT creature_id, type_name, generation_name
                    FROM dated JOIN dim_type USING (type_id) JOIN dim_generation USING (generation_id)
                ) PIVOT (count(creature_id) FOR generation_name IN (' || headers || '))';
        END
    """)
    marts.type_generation_matrix(spark, small_dir, lake.root)
    published_df = spark.table("type_generation_matrix")
    assert published_df.columns == ["type_name", "'first'", "'second'", "'it's third'"]
    assert to_multiset(published_df) == to_multiset(sql_pivot_df.fillna(0))


def test_export_overwrites_all_four_csv_files(spark, lake, awkward_dir, small_dir):
    for data_dir in (awkward_dir, small_dir):
        marts.export_mart_files(spark, data_dir, lake.root)
    exports = {
        name: " ".join(read_text_lines(lake.csv(f"exports/{name}")))
        for name in EXPECTED
    }
    metric_headers = "CREATURE_COUNT,NEXT_DIFF,PREV_DIFF"
    assert exports == {
        "type_popularity": f"TYPE_NAME,{metric_headers} ash,3,,1 bog,2,1,1 ,1,1,1 clay,0,1, dew,0,1,",
        "move_popularity": f"MOVE_ID,MOVE_NAME,{metric_headers} 1,bite,3,,0 2,dig,3,0,2 ,,1,2,1",
        "creature_rating": "CREATURE_NAME,RATING delta, , alpha,30 eps,30 beta,10 gamma,8",
        "type_generation_matrix": "TYPE_NAME,'first','second','it's third' ash,1,1,1 bog,1,2,0",
    }


def test_generations_differing_only_in_case_keep_distinct_headers(
    spark, lake, tmp_path
):
    fact_rows = [(1, 1, 2, None, 1, *[None] * 4)]
    data_dir = write_tables(
        tmp_path,
        fact_table=fact_rows,
        dim_generation=[(1, "gen"), (2, "Gen")],
        dim_type=[(1, "ash")],
    )
    marts.type_generation_matrix(spark, data_dir, lake.root)
    marts.export_mart_files(spark, data_dir, lake.root)
    for mart_df in (
        spark.table("type_generation_matrix"),
        lake.published("type_generation_matrix"),
    ):
        assert (mart_df.columns, mart_df.collect()) == (
            ["type_name", "'gen'", "'Gen'"],
            [("ash", 0, 1)],
        )
    assert read_text_lines(lake.csv("exports/type_generation_matrix")) == [
        "TYPE_NAME,'gen','Gen'",
        "ash,0,1",
    ]


def test_exported_names_round_trip_through_csv(spark, lake):
    names = [
        *filter(None, NAMES),
        '"',
        '""',
        '"quoted"',
        " ",
        "\n",
        "end\r",
        "CREATURE_NAME",
        "null",
        "x" * 30_000,
    ]
    rows = [(name, -index) for index, name in enumerate(names)]
    mart_df = spark.createDataFrame(
        [(0, *row) for row in rows], MARTS["creature_rating"].schema
    )
    assert to_multiset(
        marts.export_mart(lake, "creature_rating", mart_df)
    ) == to_multiset(rows)
    csv_text = "\n".join(read_text_lines(lake.csv("exports/creature_rating")))
    assert [name for name, _ in csv.reader(io.StringIO(csv_text, newline=""))] == [
        "CREATURE_NAME",
        *names,
    ]
