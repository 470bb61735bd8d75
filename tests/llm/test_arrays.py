"""Test the array and block helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starhatch.llm.arrays import span_hashes, window_hashes
from starhatch.llm.blocks import (
    to_binary_array,
    bounded_slices,
    flatten_utf8,
    rebatch_by_group,
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_hashes_match_iff_windows_are_equal(values, width):
    data = np.array(values, np.uint8)
    starts = np.arange(max(0, len(values) - width + 1))
    windows = [tuple(values[start : start + width]) for start in starts]
    for hashes in (
        window_hashes(data, width),
        span_hashes(data, starts, starts + width),
    ):
        assert (
            len(set(zip(windows, hashes.tolist(), strict=True)))
            == len(set(windows))
            == len(set(hashes.tolist()))
        )


@settings(deadline=None)
@given(st.lists(st.none() | st.text(), max_size=8))
def test_texts_round_trip_through_numpy(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert to_binary_array(*flatten_utf8(sliced)).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_bounded_slices_respect_limits_and_cover_all_rows():
    bounds = [
        (s.start, s.stop)
        for s in bounded_slices(np.array([4, 4, 50, 1, 0, 0, 0, 9]), 10, most_rows=3)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 6), (6, 8)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 6))
def test_rebatching_does_not_split_groups(keys, batch_size):
    keys = sorted(keys)
    batches = [
        pa.record_batch({"key": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
