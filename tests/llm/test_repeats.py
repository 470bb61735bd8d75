"""Test Burrows-Wheeler transform merging and substring deduplication against brute-force references."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhatch.llm import jobs
from starhatch.llm.burrows_wheeler import min_over_equal_windows, merge, compute_bwt
from starhatch.llm.repeats import remove_duplicate_substrings
from starhatch.session import scoped_settings
from tests.llm.corpus import (
    replace_random_words,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import LARGE_DATA_SETTINGS


def reference_repeat_removal(rows, width):
    """Yield (doc_id, removed spans, remaining bytes) for each (doc_id, text) row."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, data in sorted(ranked, reverse=True):
        min_rank.update(
            (data[i : i + width], rank) for i in range(len(data) - width + 1)
        )
    for (doc_id, _), (rank, data) in zip(rows, ranked):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if min_rank[data[i : i + width]] < rank:
                removal_mask[i : i + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def run_repeat_removal(docs_df, **options):
    rows = remove_duplicate_substrings(docs_df, **options).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=40), min_size=1
    ),
    st.integers(1, 25),
)
def test_bwt_merge_matches_sorted_rotations(shards, depth):
    bwts = [compute_bwt(np.array(shard, np.uint8), depth) for shard in shards]
    prefixes = [
        (shard * (depth + 1))[i : i + depth]
        for shard, (_, starts) in zip(shards, bwts)
        for i in starts
    ]
    order, lcp = merge([symbols for symbols, _ in bwts], depth)
    merged = [prefixes[i] for i in order]
    assert sorted(order) == list(range(len(prefixes))) and merged == sorted(prefixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *merged], merged)
    ]


def test_finds_equal_windows_across_shard_boundaries():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 100_000, np.uint8)
    values = rng.integers(0, 10**9, 100_000 - 15)
    windows = [data[i : i + 16].tobytes() for i in range(len(values))]
    min_by_window = {}
    for window, value in zip(windows, values.tolist()):
        min_by_window[window] = min(value, min_by_window.get(window, value))
    assert min_over_equal_windows(data, values, 16).tolist() == [
        min_by_window[window] for window in windows
    ]


@pytest.mark.parametrize(
    "options", [{"width": 50}, {"width": 11, "most_route_bytes": 300}]
)
def test_substring_deduplication_matches_reference(spark, options):
    base = generate_text("base", 400)
    passage = generate_text("passage", 60)
    rows = [
        *make_edge_case_rows(),
        (None, base),
        (20, "x" * 49),
        (21, "x" * 50),
        (22, "x" * 5000),
    ]
    rows += [(23, "é" * 30), (24, "é" * 25)]
    rows += [(100 - i, replace_random_words(base, i, 6)) for i in range(40)]
    rows += [
        (200 + i, f"{generate_text(i, 9)} {passage} {generate_text(-i - 1000, 9)}")
        for i in range(40)
    ]
    # Repeats within a single document are kept, as are substrings that only match across a document boundary.
    rows += [
        (300, generate_text("inner", 20) * 3),
        (301, "p" * 30),
        (302, "q" * 30),
        (303, "p" * 30 + "q" * 30),
    ]
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        assert run_repeat_removal(make_corpus_df(spark, rows), **options) == Counter(
            reference_repeat_removal(rows, options["width"])
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_corpus_without_full_windows(spark, rows):
    assert run_repeat_removal(make_corpus_df(spark, rows)) == Counter(
        reference_repeat_removal(rows, 50)
    )


def test_job_matches_reference_on_sample_data(spark, catalog_dir):
    docs = jobs.read_corpus_table(spark, catalog_dir).select("doc_id", "text").collect()
    sizes = [len(doc.text.encode()) for doc in docs]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for size, (doc_id, spans, remaining_bytes) in zip(
            sizes, reference_repeat_removal(docs, 50)
        )
    ]
    assert sorted(
        map(tuple, jobs.repeated_passages(spark, catalog_dir).collect())
    ) == sorted(expected)
