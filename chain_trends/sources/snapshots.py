"""Stored trend results served again while they are fresh.

A snapshot is written to ``<root>/<key>/computed_at=<micros>/attempt=<stamp>``
where the key is a digest of the query and all its parameters.  Only
attempts whose write committed (Spark's ``_SUCCESS`` marker) are ever read,
so a snapshot that is being written, or whose write failed, is never served.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chain_trends.functions.windows import micros, ts_lit
from chain_trends.sources import fs
from chain_trends.sources.merged import committed_attempt, write_attempt

LIFETIME_SECONDS = 82_800
PREFIX = "computed_at="


def snapshot_key(params: dict) -> str:
    text = json.dumps(params, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def fresh_snapshot(spark: SparkSession, folder: str, as_of: datetime, lifetime_seconds: int) -> str | None:
    """The newest committed snapshot with ``as_of - lifetime < computed_at <= as_of``."""
    now = micros(as_of)
    oldest = now - lifetime_seconds * 1_000_000
    found = []
    for name in fs.child_names(spark, folder):
        if name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            stamp = int(name[len(PREFIX):])
            if oldest < stamp <= now:
                path = committed_attempt(spark, f"{folder}/{name}")
                if path is not None:
                    found.append((stamp, path))
    return max(found)[1] if found else None


def serve(
    spark: SparkSession,
    root: str,
    params: dict,
    as_of: datetime,
    build: Callable[[], DataFrame],
    lifetime_seconds: int = LIFETIME_SECONDS,
) -> DataFrame:
    """A fresh stored result for ``params`` at ``as_of``, else ``build()`` stored with ``computed_at = as_of``."""
    folder = f"{root.rstrip('/')}/{snapshot_key(params)}"
    found = fresh_snapshot(spark, folder, as_of, lifetime_seconds)
    if found is None:
        found = write_attempt(build().withColumn("computed_at", ts_lit(as_of)), f"{folder}/{PREFIX}{micros(as_of)}")
    return spark.read.parquet(found)
