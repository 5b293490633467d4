"""Elias-Fano sequences against plain arrays."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiprisk.llm.elias_fano import EliasFano


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**64 - 1)), max_size=80), st.lists(st.integers(0, 2**64 - 1), max_size=9))
def test_numbers_come_back_and_are_found(numbers, others):
    plain = np.sort(np.array(numbers, np.uint64))
    coded = EliasFano.encode(plain)
    assert coded[np.arange(len(plain))].tolist() == plain.tolist()
    wanted = [*numbers, *others, 0, 41]
    places = coded.find(np.array(wanted, np.uint64)).tolist()
    assert places == [plain.tolist().index(x) if x in numbers else -1 for x in wanted]


@pytest.mark.parametrize("top", [2**64, 2**32, 10**6])
def test_many_numbers_take_little_room(top):
    plain = np.sort(np.random.default_rng(1).integers(0, top, 200_000, dtype=np.uint64))
    coded = EliasFano.encode(plain)
    assert (coded[np.arange(len(plain))] == plain).all()
    assert (plain[coded.find(plain)] == plain).all()
    bits = 8 * (coded.lower.nbytes + coded.upper.nbytes + coded.ones.nbytes) / len(plain)
    assert bits < 5 + np.log2(top / len(plain))
