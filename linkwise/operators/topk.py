"""Bounded collection of small results to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result whose size is bounded by construction, checking the bound."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not meant to reach the driver")
    return rows
