"""Sorted places of hashes, and values that repeat within a text."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm import words


@pytest.mark.parametrize("shift", [0, 40])
def test_in_order_keeps_equal_keys_by_place(shift):
    # unshifted keys differ only in bits that give way to their places
    keys = np.random.default_rng(5).integers(0, 300, 2000).astype(np.uint64) << np.uint64(shift)
    at, same = words.in_order(keys)
    assert at.tolist() == np.argsort(keys, kind="stable").tolist()
    assert at[~same].tolist() == np.unique(keys, return_index=True)[1].tolist()


def test_in_order_of_nothing():
    at, same = words.in_order(np.zeros(0, np.uint64))
    assert len(at) == len(same) == 0


def test_repeated_looks_at_each_text_alone():
    values = np.array([7, 8, 7, 7, 8, 9, 8], np.uint64)
    twice, later = words.repeated(values, np.array([0, 4, 4, 7]))
    assert twice.tolist() == [True, False, True, True, True, False, True]
    assert later.tolist() == [False, False, True, True, False, False, True]
