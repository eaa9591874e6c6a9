"""Streaming merge of the transaction feed into the latest-transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chain_trends import schemas
from chain_trends.functions.buckets import utc_day
from chain_trends.operators.latest import TX_COLUMNS, latest_transactions
from chain_trends.sources.merged import read_batches, store_merged, write_batch
from chain_trends.streaming.feed import epoch_label, run_to_end, table_feed, work_dirs

MERGED_SCHEMA = schemas.with_fields(schemas.TRANSACTIONS, deliveries=T.LongType(), day=T.DateType())


def merge_step(target: str):
    def step(batch: DataFrame, epoch_id: int) -> None:
        state = latest_transactions(batch).withColumn("day", utc_day("timestamp"))
        write_batch(state, target, epoch_label(epoch_id), partition_by=("chain", "day"))

    return step


def read_merged_transactions(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: one row per chain and hash over every merged epoch."""
    parts = read_batches(spark, target, MERGED_SCHEMA).select(*TX_COLUMNS, "deliveries")
    return latest_transactions(parts)


def ingest(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Merge all new files of ``stream``, then store the merged table by chain and day and read it."""
    run_to_end(stream, merge_step(target), checkpoint)

    def merged(parts: DataFrame) -> DataFrame:
        return latest_transactions(parts).withColumn("day", utc_day("timestamp"))

    stored = store_merged(spark, target, merged, MERGED_SCHEMA, partition_by=("chain", "day"))
    return spark.read.schema(MERGED_SCHEMA).parquet(stored).select(*TX_COLUMNS, "deliveries")


def transactions_stream_ingest(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the feed as a stream into a merged table partitioned by chain and day.

    Each epoch stores the merged state of its deliveries; when no file is
    left, all epochs are merged into one table with one row per transaction,
    equal to merging every delivery at once.  Running
    again with the same ``target`` and ``checkpoint`` picks up new files only.
    """
    target, checkpoint = work_dirs(spark, "transactions_stream", target, checkpoint)
    return ingest(spark, table_feed(spark, folder, max_files_per_trigger), target, checkpoint)


