"""Test benchmark contamination detection with synthetic questions."""

import pytest

from starhatch.llm import jobs
from starhatch.llm.decontamination import drop_contaminated, flag_contamination
from starhatch.session import scoped_settings
from tests.llm.corpus import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import LARGE_DATA_SETTINGS, to_multiset

QUESTION_TEMPLATE = (
    "{0} walks {2} to the market while {1} rides {3} to the harbour. "
    "If {4} rests on the way and {5} does not, how much further has {6} travelled than {7}?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "3 km", "12 km", "Alice", "Bob", "Bob", "Alice"
)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, generate_text("item", 40)),
    (3, "name the largest moon of them"),
    (4, "yes"),
    (5, None),
    (6, ""),
]


def surround_with_filler(text):
    return f"{generate_text(1, 30)} {text} {generate_text(2, 30)}"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_reparameterised_items_match_only_with_consistent_substitutions(spark):
    words = generate_text("item", 40).split()
    walker, rider = "Mary Ann", "Chen"
    reparameterised = QUESTION_TEMPLATE.format(
        walker,
        rider,
        "1,250.5 miles",
        "twenty five yards",
        walker,
        rider,
        rider,
        walker,
    )
    cases = {
        101: (surround_with_filler(QUESTION), [(1, False)]),
        102: (surround_with_filler(QUESTION).upper(), [(1, False)]),
        103: (QUESTION.lower().replace(" ", "\n  ").replace(",", ""), [(1, False)]),
        104: (surround_with_filler(reparameterised), [(1, True)]),
        105: (
            surround_with_filler(
                QUESTION_TEMPLATE.format(
                    "Ann", "Bea", "4 km", "5 km", "Cem", "Dov", "Eli", "Fay"
                )
            ),
            [],
        ),
        106: (surround_with_filler(" ".join(words[10:25])), [(2, False)]),
        107: (surround_with_filler(" ".join(words[10:19])), []),
        108: (" ".join([*words[:10], "inserted", *words[10:20]]), [(2, False)]),
        109: (
            surround_with_filler("Name the largest moon of them") + QUESTION * 50,
            [(1, False), (3, False)],
        ),
        110: ("yes 3 km 12 km 1 2 3 4 5 6 7 8 9 10 11 12 13 14", []),
    }
    rows = make_edge_case_rows() + [
        (doc_id, text) for doc_id, (text, _) in cases.items()
    ]
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        flagged = flag_contamination(
            make_corpus_df(spark, rows),
            benchmark(spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1]),
        ).collect()
    actual = {
        row.doc_id: [(m.item_id, m.reparameterised) for m in row.matches]
        for row in flagged
        if row.contaminated
    }
    assert len(flagged) == len(rows)
    assert actual == {
        doc_id: matches for doc_id, (_, matches) in cases.items() if matches
    }


@pytest.mark.parametrize("session_settings", [{}, LARGE_DATA_SETTINGS])
def test_substituted_numbers_match_when_aligned_with_item_text(spark, session_settings):
    mean_template = "What is the mean of {} kg, {} kg, {} kg, {} kg and {} kg?"
    prefix = generate_text("series", 14)
    items = [
        (1, mean_template.format(12, 15, 18, 21, 24)),
        (2, prefix + " 7" * 12),
        (3, "1 2 3 4 5 6 7 8 20 30 40 50 60"),
    ]
    items += [(4, "11 12 13 14 15 16 17 18 19 is the start of which series")]
    items += [(5, f"{generate_text('list', 14)} 1 2 3 4 5" + " 1" * 8)]
    cases = {
        101: (
            surround_with_filler(mean_template.format(3, 5, 7, 9, 11)),
            [(1, 16, True)],
        ),
        None: (
            surround_with_filler(mean_template.format(3, 5, 7, 9, 11)),
            [(1, 16, True)],
        ),
        102: (surround_with_filler(items[0][1]), [(1, 16, False)]),
        103: (
            surround_with_filler(
                "31 32 33 34 35 36 37 38 39 is the start of which series"
            ),
            [(4, 15, True)],
        ),
        104: (surround_with_filler(prefix + " 9" * 12), [(2, 26, True)]),
        105: (surround_with_filler(items[2][1]), [(3, 13, False)]),
        # Inconsistently substituted numbers neither extend a match nor invalidate the text matched before them.
        106: (surround_with_filler(mean_template.format(3, 5, 7, 3, 3)), []),
        107: (
            surround_with_filler(
                f"{generate_text('list', 14)} 1 2 3 4 5 6 7 8 9 10 11 12 13"
            ),
            [(5, 19, False)],
        ),
        # Substituted numbers do not match when the item text is misaligned or missing.
        108: (
            surround_with_filler(
                "What is the mean of 3 kg, 5 kg, 7 apples? Take 3 kg, 5 kg, 7 kg, 9 kg and 11 kg"
            ),
            [],
        ),
        109: (surround_with_filler(" ".join(map(str, range(200)))), []),
    }
    docs_df = make_corpus_df(
        spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
    )
    with scoped_settings(spark, session_settings):
        flagged = flag_contamination(docs_df, benchmark(spark, items)).collect()
    actual = {row.doc_id: list(map(tuple, row.matches)) for row in flagged}
    assert actual == {doc_id: matches for doc_id, (_, matches) in cases.items()}


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark):
    docs_df = make_corpus_df(
        spark,
        make_edge_case_rows()
        + [(10, surround_with_filler(QUESTION)), (None, QUESTION), (None, QUESTION)],
    )
    assert to_multiset(
        drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    ) == to_multiset(make_corpus_df(spark, make_edge_case_rows()))


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, QUESTION), (2, None)], [])]
)
def test_empty_corpus_or_benchmark_has_no_matches(spark, rows, items):
    flagged_df = flag_contamination(
        make_corpus_df(spark, rows), benchmark(spark, items)
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(rows)


def test_job_flags_sample_documents_containing_benchmark_items(spark, catalog_dir):
    items = [
        row.text.upper()
        for row in jobs.read_corpus_table(spark, catalog_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: row.text.upper()
        for row in jobs.read_corpus_table(spark, catalog_dir).collect()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_df = jobs.benchmark_contamination(spark, catalog_dir).filter("contaminated")
    assert expected_ids and {row.doc_id for row in flagged_df.collect()} == expected_ids
