"""Cutting rows into ranges of a 64-bit key by splitters taken from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_splitters(keys: DataFrame, key: str, ranges: int) -> list[int]:
    """Ascending distinct keys that end ``ranges`` ranges with about as many rows each; the last is the largest key.

    One aggregation with a fixed-size summary per task; at most
    ``ranges`` numbers reach the caller.  No rows: an empty list.
    """
    steps = [i / ranges for i in range(1, ranges)] or [0.5]
    row = keys.agg(
        F.percentile_approx(key, steps, max(10_000, 20 * ranges)).alias("cuts"), F.max(key).alias("top")
    ).first()
    return sorted({*row.cuts, row.top}) if row.top is not None else []


def literal_array(values: list, kind: str) -> Column:
    """A constant array, given to Spark as one text instead of one expression per value."""
    return F.from_json(F.lit(str([*map(int, values)])), f"array<{kind}>")


def range_of(key: Column, splitters: list[int]) -> Column:
    """Index (from 0) of the first splitter that is not below ``key``; found by halving steps."""
    ends, steps = literal_array(splitters, "bigint"), []
    step = 1 << max(0, len(splitters).bit_length() - 1)
    while step:
        steps.append(step)
        step //= 2

    def further(at: Column, by: Column) -> Column:
        return F.when(at + by > len(splitters), at).when(F.get(ends, at + by - 1) < key, at + by).otherwise(at)

    return F.aggregate(literal_array(steps, "int"), F.lit(0), further)
