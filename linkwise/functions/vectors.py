"""Column expressions over sparse count vectors held as ``map<int, int>``.

A count vector maps a vocabulary index to the number of times that term occurs.
Maps are readable by SQL functions, stay sparse, and cost nothing when a paper
has few vocabulary terms; MLlib vectors appear only at the model boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum over indices of ``(a[i] - b[i])^2``, a missing index counting as 0.

    This is the squared Euclidean distance; no root is taken. Counts are whole
    numbers, so the sum is computed exactly in 64-bit integers and then cast to
    double. ``map_zip_with`` merges the two maps by key in linear time.
    """
    diffs = F.map_zip_with(
        _c(a), _c(b),
        lambda k, x, y: F.coalesce(x, F.lit(0)).cast("bigint") - F.coalesce(y, F.lit(0)).cast("bigint"),
    )
    total = F.aggregate(F.map_values(diffs), F.lit(0).cast("bigint"), lambda s, d: s + d * d)
    return total.cast("double")


def year_gap(a: Column | str, b: Column | str) -> Column:
    """Absolute difference of two years; null when either year is null."""
    return F.abs(_c(a).cast("int") - _c(b).cast("int"))


def vector_terms(v: Column | str) -> Column:
    """Number of distinct vocabulary terms in a count vector."""
    return F.size(F.map_keys(_c(v)))


def vector_tokens(v: Column | str) -> Column:
    """Total occurrences held by a count vector."""
    return F.aggregate(F.map_values(_c(v)), F.lit(0).cast("bigint"), lambda s, n: s + n.cast("bigint"))
