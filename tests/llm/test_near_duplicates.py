"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhatch.llm import jobs
from starhatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from starhatch.llm.shingles import (
    exact_shingle_sets,
    hashed_shingle_sets,
    similarity_sketches,
    find_spanning_edges,
)
from starhatch.session import scoped_settings
from tests.llm.corpus import (
    replace_random_words,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import LARGE_DATA_SETTINGS, to_multiset


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def reference_similar_pairs(shingle_sets, threshold_pct=80):
    for (left_index, left), (right_index, right) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            yield left_index, right_index


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows, width):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [reference_shingles(text, width) for _, text in rows]
    edges = [(ids[i], ids[j]) for i, j in reference_similar_pairs(shingle_sets)]
    component = reference_connected_components(
        ids, [edge for edge in edges if None not in edge]
    )
    return Counter(
        (n, len(shingles), component[n], component[n] == n)
        for n, shingles in zip(ids, shingle_sets)
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n ", max_size=30), min_size=1),
    st.integers(1, 3),
    st.integers(20, 100),
)
def test_shingle_sets_and_components_match_reference(texts, width, threshold_pct):
    expected_sets = [reference_shingles(text, width) for text in texts]
    array = pa.array(texts, pa.string())
    exact_sets = exact_shingle_sets(array, width)
    nodes = range(len(texts))
    for shingle_sets in (exact_sets, hashed_shingle_sets(array, width)):
        assert np.diff(shingle_sets.offsets).tolist() == list(map(len, expected_sets))
    actual = reference_connected_components(
        nodes, find_spanning_edges(exact_sets, threshold_pct)
    )
    assert actual == reference_connected_components(
        nodes, reference_similar_pairs(expected_sets, threshold_pct)
    )


@pytest.mark.parametrize("words", [3, 60, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(words):
    estimates = []
    for trial in range(60):
        tokens = [f"{trial}-{i}" for i in range(words + words // 3)]
        texts = pa.array([" ".join(tokens[:words]), " ".join(tokens[-words:])])
        left, right = similarity_sketches(hashed_shingle_sets(texts, 1), 240)
        assert left.max() < np.iinfo(np.uint64).max
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.015)
    assert np.std(estimates) < 1.2 * (0.25 / 240) ** 0.5


def test_edge_cases_transitive_chains_and_threshold_match_reference(spark):
    words = generate_text("chain", 300).split()
    rows = make_edge_case_rows() + [
        (100 - step, " ".join(words[8 * step : 8 * step + 100])) for step in range(20)
    ]
    rows += [
        (200, "a b c d e f"),
        (201, "A b  c\td e"),
        (202, "a b c d"),
        (203, "A"),
        (204, "É"),
        (205, "é"),
    ]
    assert to_multiset(
        near_duplicate_groups(
            make_corpus_df(spark, rows), SimilarityConfig(shingle_words=2)
        )
    ) == reference_duplicate_groups(rows, 2)


def test_groups_duplicates_by_words_despite_hash_collisions(spark):
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    texts = [
        thue_morse,
        complement,
        f"{thue_morse} x {complement} x",
        "a b a b",
        "b a b",
        " A\vb\fa\rb ",
        "a b a\xa0b",
    ]
    rows = list(enumerate(texts))
    assert to_multiset(
        near_duplicate_groups(
            make_corpus_df(spark, rows), SimilarityConfig(shingle_words=2)
        )
    ) == reference_duplicate_groups(rows, 2)


def test_dense_clusters_match_reference(spark):
    base = generate_text("base", 100)
    passage = generate_text("passage", 100)
    rows = [(i, replace_random_words(base, i, 1 + i % 7)) for i in range(150)]
    rows += [(200 + i, f"{passage} {generate_text(i, 9 + i % 25)}") for i in range(150)]
    rows += [(400 + i, base) for i in range(150)]
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        groups_df = near_duplicate_groups(
            make_corpus_df(spark, rows),
            SimilarityConfig(shingle_words=2, part_bytes=6000),
        )
        assert to_multiset(groups_df) == reference_duplicate_groups(rows, 2)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    base = generate_text("base", 300)
    rows = [
        (3, base),
        (2, replace_random_words(base, 0, 2)),
        (4, replace_random_words(base, 1, 40)),
        (5, None),
        (6, None),
        (None, base),
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, [(2, None), (4, "short"), *rows, rows[1], (2, "brief")])
    )
    assert to_multiset(deduplicated_df) == to_multiset(make_corpus_df(spark, rows[1:]))
    assert drop_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    docs = jobs.read_corpus_table(spark, input_dir).select("doc_id", "text").collect()
    assert to_multiset(
        jobs.near_duplicates(spark, input_dir)
    ) == reference_duplicate_groups(docs, 2)
