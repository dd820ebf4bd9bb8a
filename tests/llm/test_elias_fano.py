import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketmill.llm.elias_fano import EliasFano, PackedIntegers

numbers = st.one_of(st.integers(0, 300), st.integers(0, 2**63 - 1))


def assert_matches_numpy(values, targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        [*targets, *values], np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    indices, is_exact_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.one_of(st.lists(st.integers(0, 300), max_size=200), st.lists(numbers)),
    st.lists(numbers),
)
def test_access_and_successor_match_numpy(values, targets):
    assert_matches_numpy(values, targets)


def test_long_sequences_with_dense_ranges_and_gaps():
    rng = np.random.default_rng(1)
    assert_matches_numpy(
        [*range(5000), *rng.integers(10**9, 2 * 10**9, 5000)],
        rng.integers(0, 3 * 10**9, 5000),
    )


@pytest.mark.parametrize("width", [0, 1, 7, 13, 32, 63])
def test_packed_integers_round_trip(width):
    values = np.random.default_rng(width).integers(0, 2**width, 500)
    assert (
        PackedIntegers(PackedIntegers.encode(values, width)).at(np.arange(500)).tolist()
        == values.tolist()
    )


def test_bits_per_value_is_bounded_by_log_mean_gap_plus_overhead():
    values = np.sort(np.random.default_rng(2).integers(0, 2**26, 2**16))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 10 + 5.1
