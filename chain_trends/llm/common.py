"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends.session import new_work_dir
from chain_trends.sources import fs

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 50_000
TEXTS_PER_BATCH = 500


def small_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH) -> None:
    """Let Python workers get at most ``rows`` texts at a time, as these may be long; a smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def stored(table: DataFrame, purpose: str = "text-operators", split_by: str | None = None) -> DataFrame:
    """``table`` written to the shared folder and read back; compressed, unlike a checkpoint.

    Rows can be read by single values of ``split_by``, the last column.
    """
    return _stored_at(new_work_dir(table.sparkSession, purpose), table, split_by)


def _stored_at(path: str, table: DataFrame, split_by: str | None = None) -> DataFrame:
    table.write.option("compression", "zstd").parquet(path, partitionBy=split_by)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def stored_briefly(table: DataFrame, purpose: str = "text-operators") -> Iterator[DataFrame]:
    """``table`` as :func:`stored` gives it, in a new folder that is removed at the end of this block."""
    path = new_work_dir(table.sparkSession, purpose)
    try:
        yield _stored_at(path, table)
    finally:
        fs.remove(table.sparkSession, path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends within this block, so that many steps need the disk of one.

    For steps that store their results: a table that is not stored would be
    shuffled anew when it is used again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was.

    ``lower`` is much faster than ``translate`` but also changes accented
    capitals, so it serves only texts without any multi-byte character.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def small_side(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``limit`` rows, else as it is (a shuffle join)."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table
