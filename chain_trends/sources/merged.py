"""Tables written as append-only batch attempts and read merged.

Every write goes to a fresh folder ``<target>/batch=<id>/attempt=<stamp>``
and nothing is ever deleted.  Readers take, for each batch, only its newest
attempt whose write committed (Spark's ``_SUCCESS`` marker), so:

- writing the same batch again (a rerun, or a stream epoch replayed after
  a failure) supersedes the earlier attempt instead of adding to it;
- an attempt that failed half way is never read.

Merging tables read the partial state of every batch and combine it with
an associative, commutative merge, so batches may arrive in any order.
Listing batch folders is metadata work on the driver, bounded by the
number of batches, not by the data.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chain_trends.sources import fs

BATCH = "batch"
ATTEMPT = "attempt"


def attempt_stamp() -> str:
    """Sorts by creation time; the random tail keeps concurrent writers apart."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_attempt(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a new attempt folder under ``folder`` and return its path."""
    path = f"{folder}/{ATTEMPT}={attempt_stamp()}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest attempt under ``folder`` whose write committed."""
    attempts = sorted((n for n in fs.child_names(spark, folder) if n.startswith(f"{ATTEMPT}=")), reverse=True)
    for name in attempts:
        if fs.exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def write_batch(state: DataFrame, target: str, batch_id: str, partition_by: Sequence[str] = ()) -> str:
    """Store one batch's rows in ``target``; a later write of the same ``batch_id`` supersedes it."""
    return write_attempt(state, f"{target}/{BATCH}={batch_id}", partition_by)


def batch_attempts(spark: SparkSession, target: str) -> dict[str, str]:
    """Batch id to the path of its newest committed attempt."""
    found = {}
    for name in fs.child_names(spark, target):
        if name.startswith(f"{BATCH}="):
            path = committed_attempt(spark, f"{target}/{name}")
            if path is not None:
                found[name[len(BATCH) + 1:]] = path
    return found


def with_layout(schema: T.StructType, *partition_columns: str) -> T.StructType:
    """``schema`` plus the folder-level columns of this layout."""
    names = {f.name for f in schema.fields}
    extra = [T.StructField(c, T.StringType()) for c in (BATCH, ATTEMPT, *partition_columns) if c not in names]
    return T.StructType(list(schema.fields) + extra)


def read_paths(spark: SparkSession, target: str, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read ``paths`` under ``target`` with folder-level columns taken from the layout."""
    full = with_layout(schema)
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", target).parquet(*paths)


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The newest committed attempt of every batch, with ``batch`` and ``attempt`` columns."""
    return read_paths(spark, target, sorted(batch_attempts(spark, target).values()), schema)


def read_merged(spark: SparkSession, target: str, combine: Callable[[DataFrame], DataFrame], schema: T.StructType) -> DataFrame:
    """The merged table: ``combine`` over the partial states of every batch."""
    return combine(read_batches(spark, target, schema).drop(BATCH, ATTEMPT))


def store_merged(
    spark: SparkSession, target: str, combine: Callable[[DataFrame], DataFrame], schema: T.StructType, partition_by: Sequence[str] = ()
) -> str:
    """Write the merged table and return its path; any Parquet reader finds one row per key there.

    A single batch is merged already, so its own folder is the answer.
    """
    batches = batch_attempts(spark, target)
    if len(batches) == 1:
        return next(iter(batches.values()))
    return write_attempt(read_merged(spark, target, combine, schema), f"{target}/merged", partition_by)


def input_batch_id(folder: str) -> str:
    """A batch id for everything read from ``folder``: reading it again replaces what it gave before."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:32]


def newest_per_partition(spark: SparkSession, target: str, column: str) -> list[str]:
    """For each value of the partition ``column``, its folder in the newest batch holding it.

    Batches are compared by id, so ids must sort in write order (as
    zero-padded stream epochs do).  This lets a batch replace some
    partitions of a table while older batches keep serving the rest.
    """
    newest: dict[str, str] = {}
    for batch_id, path in sorted(batch_attempts(spark, target).items()):
        for name in fs.child_names(spark, path):
            if name.startswith(f"{column}="):
                newest[name] = f"{path}/{name}"
    return sorted(newest.values())
