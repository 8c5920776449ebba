"""Verify that ``assert_same_rows``, which the other tests rely on, detects differences."""

import math

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows

ROWS = pa.table({"key": ["a", None, "a"], "value": [1.0, math.nan, None]})


def test_ignores_row_order_and_rounding_error():
    assert_same_rows(ROWS, [("a", None), ("a", 1.0 + 1e-12), (None, math.nan)])


@pytest.mark.parametrize(
    "other",
    [
        [("a", None), ("a", 1.0 + 1e-8), (None, math.nan)],
        [("a", None), ("a", 1.0), (None, None)],
        [("a", None), ("a", 1.0), ("", math.nan)],
        [("a", None), ("b", 1.0), (None, math.nan)],
        [("a", None), ("a", 1.0)],
    ],
)
def test_detects_value_and_row_count_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(ROWS, other)
