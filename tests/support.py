"""Helpers for order-insensitive row comparison with floating-point tolerance."""

import math

TOLERANCE = 2e-9


def collect_rows(result):
    """Collect a DataFrame or an Arrow table into a list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_inexact(value):
    return isinstance(value, float) or (
        isinstance(value, list) and bool(value) and isinstance(value[0], float)
    )


def _sort_key(row):
    float_fields = [
        value if isinstance(value, list) else [value]
        for value in row
        if _is_inexact(value)
    ]
    exact_fields = [None if _is_inexact(value) else str(value) for value in row]
    return repr(exact_fields), [
        round(number, 6) for values in float_fields for number in values
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual, expected):
    sides = (
        collect_rows(side) if hasattr(side, "schema") else map(tuple, side)
        for side in (actual, expected)
    )
    actual, expected = (sorted(rows, key=_sort_key) for rows in sides)
    differences = [
        pair
        for pair in zip(actual, expected)
        if pair[0] != pair[1] and not _is_close(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} of {len(actual)} and {len(expected)} rows differ: {differences[:3]}"
    assert len(actual) == len(expected)
