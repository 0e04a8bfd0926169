"""The row matcher of the tests accepts no wrong values."""

import pytest

from tests.support import assert_rows_match

NAMES = ["name", "count", "flag", "mean"]
ROW = ("a", 100, True, 4.2)


@pytest.mark.parametrize("wrong", [("a", 101, True, 4.2), ("a", 100, False, 4.2), ("a", 100, True, 4.3), ("b", 100, True, 4.2)])
def test_wrong_values_fail(wrong):
    with pytest.raises(AssertionError):
        assert_rows_match(NAMES, [ROW], NAMES, [wrong])


def test_summation_order_is_forgiven():
    assert_rows_match(NAMES, [ROW], NAMES, [("a", 100, True, 4.2 + 1e-13)])
