"""Tests for packing sorted integers and counts."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farelake.llm.packing import pack_counts, pack_sorted, unpack_counts, unpack_sorted


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
@example([0, 2**64 - 1])
@example([2**64 - 1] * 9)
def test_sorted_integers_round_trip(values):
    assert unpack_sorted(pack_sorted(np.array(values, np.uint64))).tolist() == values


@settings(database=None, deadline=None)
@given(st.lists(st.just(1) | st.integers(1, 10**9), min_size=1))
def test_counts_round_trip(counts):
    assert unpack_counts(pack_counts(np.array(counts))).tolist() == counts


def test_packed_size_per_value_is_at_most_mean_gap_width_plus_two_bits():
    values = np.sort(np.random.default_rng(1).integers(2**24, size=2**14))
    assert 8 * len(pack_sorted(values)) <= 12 * len(values)
