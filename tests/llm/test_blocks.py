"""Helpers that keep the number of exchanged rows and the sorting cheap."""

import numpy as np
import pytest

from tariffline.llm import katz
from tariffline.llm.blocks import portion, sort_order


def rows_exchanged(text_bytes):
    slices = text_bytes / portion(text_bytes, katz._SLICE_BYTES, katz._MOST_SLICE_BYTES)
    return slices * text_bytes / portion(text_bytes, katz.BUCKET_BYTES, katz.MOST_BUCKET_BYTES)


def test_rows_between_slices_and_buckets_grow_with_the_table():
    assert rows_exchanged(3 << 30) <= 3 * rows_exchanged(1 << 30)
    assert portion(1 << 20, 4, 16) == 4 and portion(1 << 50, 4, 16) == 16


@pytest.mark.parametrize("groups", [0, 1, 200, 60_000, 100_000])
def test_sort_order_sorts_within_groups(groups):
    rng = np.random.default_rng(groups)
    size = 2 * groups
    group, value = rng.integers(0, max(1, groups), size), rng.integers(0, 1 << 63, size, dtype=np.uint64)
    order = sort_order(group, value)
    expected = np.lexsort((value, group))
    assert np.array_equal(group[order], group[expected]) and np.array_equal(value[order], value[expected])
