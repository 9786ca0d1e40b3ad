"""Tests that compare array helpers and the sorted-run merge with naive implementations."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from factorloom.llm import arrays
from factorloom.llm.sorted_runs import front_code, merge_runs

KEYS = st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5).map(bytes)


@given(st.lists(st.lists(KEYS, min_size=1).map(sorted), min_size=1, max_size=9))
def test_merge_runs_returns_sorted_keys_and_common_prefix_lengths(runs):
    encoded_runs = [
        front_code(np.frombuffer(b"".join(run), np.uint8).reshape(-1, 5))
        for run in runs
    ]
    keys, prefix_lengths, source_indices = merge_runs(
        encoded_runs, [len(run) for run in runs], 5
    )
    input_keys = [key for run in runs for key in run]
    expected = sorted(input_keys)
    assert (
        [key.tobytes() for key in keys]
        == expected
        == [input_keys[i] for i in source_indices]
    )
    assert sorted(source_indices) == list(range(len(expected)))
    assert prefix_lengths.tolist() == [
        len(os.path.commonprefix(p)) for p in zip([b"", *expected], expected)
    ]


@given(st.binary(max_size=40), st.integers(1, 13))
def test_rolling_hashes_and_sliding_window_argmin(data, width):
    hashes = arrays.gram_hashes(np.frombuffer(data, np.uint8), width)
    ngrams = [list(data[i : i + width]) for i in range(len(data) - width + 1)]
    rows = np.array(ngrams, np.uint8).reshape(-1, width)
    assert hashes.tolist() == arrays.row_hashes(rows).tolist()
    expected_argmin = [
        i + np.argmin(hashes[i : i + 5] >> 32) for i in range(len(hashes) - 4)
    ]
    assert arrays.sliding_window_argmin(hashes, 5).tolist() == expected_argmin


def test_runs_do_not_cross_text_boundaries():
    data, offsets = arrays.flatten_bytes(pa.array(["skip", "ab c", None, "d", " "])[1:])
    starts, ends = arrays.find_runs(data != 32, offsets)
    assert [data[start:end].tobytes() for start, end in zip(starts, ends)] == [
        b"ab",
        b"c",
        b"d",
    ]
