"""Replay of a time-to-live answer cache over a request log.

Per cache key, the first request computes an entry at its time ``c``;
every later request with ``c <= t < c + ttl`` is a hit, and the first one
at or after ``c + ttl`` computes the next entry.  The chain of entries is
sequential per key, but it depends only on the distinct request instants
of the key, so the log is first reduced to those instants (bounded by the
time span at the log's resolution, however many requests repeat them).
A vectorized pandas step walks each key's instants with binary search,
one step per entry.  Entries are then spread over the UTC days they
cover, so matching requests to entries is an equi-join on key and day
that splits even the busiest key across many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chain_trends.functions.buckets import MICROS_PER_DAY

TTL_SECONDS = 82_800
"""How long a cached answer is served: 23 hours."""

ENTRY_SCHEMA = "key string, computed_us long, miss_id long"


def _entries(ttl_us: int):
    def walk(instants: pd.DataFrame) -> pd.DataFrame:
        instants = instants.sort_values("t")
        times = instants["t"].to_numpy(dtype=np.int64)
        first_ids = instants["first_id"].to_numpy(dtype=np.int64)
        picks = []
        i = 0
        while i < len(times):
            picks.append(i)
            i = int(np.searchsorted(times, times[i] + ttl_us, side="left"))
        picks = np.asarray(picks, dtype=np.int64)
        return pd.DataFrame(
            {"key": instants["key"].iloc[0], "computed_us": times[picks], "miss_id": first_ids[picks]}
        )

    return walk


def replay(requests: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """``requests`` (``request_id, requested_at, key``; one row per request) with ``hit`` and ``computed_at``."""
    ttl_us = ttl_seconds * 1_000_000
    timed = requests.withColumn("t", F.unix_micros("requested_at"))
    instants = timed.groupBy("key", "t").agg(F.min("request_id").alias("first_id"))
    entries = instants.groupBy("key").applyInPandas(_entries(ttl_us), ENTRY_SCHEMA)
    covered = entries.withColumn(
        "day",
        F.explode(
            F.sequence(
                F.floor(F.col("computed_us") / MICROS_PER_DAY),
                F.floor((F.col("computed_us") + ttl_us - 1) / MICROS_PER_DAY),
            )
        ),
    )
    keyed = timed.withColumn("day", F.floor(F.col("t") / MICROS_PER_DAY))
    matched = keyed.join(covered, ["key", "day"], "inner").where(
        (F.col("computed_us") <= F.col("t")) & (F.col("t") < F.col("computed_us") + ttl_us)
    )
    return matched.select(
        "request_id",
        (F.col("request_id") != F.col("miss_id")).alias("hit"),
        F.timestamp_micros("computed_us").alias("computed_at"),
    )
