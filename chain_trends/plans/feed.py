"""Jobs over the raw transaction feed: format checks, merging deliveries, lateness, repeats.

A delivery is not a transaction: the feed re-delivers rows, confirms some
later, delivers some late.  These jobs make that visible and produce one
current row per transaction.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chain_trends import CHAINS, schemas
from chain_trends.functions.addresses import ADDRESS_PATTERN, HASH_PATTERN, has_upper_hex
from chain_trends.operators.latest import TX_COLUMNS, latest_transactions, status_rank
from chain_trends.session import new_work_dir
from chain_trends.sources.merged import input_batch_id, read_merged, store_merged, write_batch
from chain_trends.sources.tables import read_table

LATEST_SCHEMA = schemas.with_fields(schemas.TRANSACTIONS, deliveries=T.LongType())


def validation_problem() -> F.Column:
    """The first feed rule a transaction row breaks, NULL when it breaks none."""
    to = F.col("to_address")
    return (
        F.when(~F.coalesce(F.col("chain").isin(list(CHAINS)), F.lit(False)), "chain")
        .when(~F.coalesce(F.col("transaction_hash").rlike(HASH_PATTERN), F.lit(False)), "hash")
        .when(~F.coalesce(F.col("from_address").rlike(ADDRESS_PATTERN), F.lit(False)), "sender")
        .when(to.isNotNull() & ~to.rlike(ADDRESS_PATTERN), "recipient")
        .when((F.col("gas_used") < 0) | (F.col("gas_price") < 0), "gas")
        .when(F.col("ingested_at") < F.col("timestamp"), "ingested")
        .when(has_upper_hex(F.col("from_address")) | F.coalesce(has_upper_hex(to), F.lit(False)), "case")
    )


def validate(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("problem", validation_problem())


def transactions_validate(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every delivered row with the first format rule it breaks (``problem``, NULL when clean).

    Clean rows are written to ``<output>/clean`` and failing rows, with
    their rule, to ``<output>/quarantine``; the answer is read back from them.
    """
    output = output or new_work_dir(spark, "validated")
    checked = validate(read_table(spark, folder, "chain_transactions"))
    checked.where(F.col("problem").isNull()).drop("problem").write.parquet(f"{output}/clean")
    checked.where(F.col("problem").isNotNull()).write.parquet(f"{output}/quarantine")
    clean = spark.read.schema(schemas.TRANSACTIONS).parquet(f"{output}/clean").withColumn("problem", F.lit(None).cast("string"))
    quarantined = spark.read.schema(schemas.with_fields(schemas.TRANSACTIONS, problem=T.StringType())).parquet(f"{output}/quarantine")
    return clean.unionByName(quarantined)


def upsert_transactions(deliveries: DataFrame, target: str, batch_id: str) -> None:
    """Merge a batch of deliveries into the latest-transactions table at ``target``.

    Re-merging the same ``batch_id`` replaces that batch's contribution, so
    a rerun is idempotent; batches merge in any order.
    """
    write_batch(latest_transactions(deliveries), target, batch_id)


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    return read_merged(spark, target, latest_transactions, LATEST_SCHEMA)


def transactions_latest(spark: SparkSession, folder: str, target: str | None = None, batch_id: str | None = None) -> DataFrame:
    """One current row per chain and transaction hash, later deliveries replacing earlier ones.

    Among deliveries with the greatest ``ingested_at``, confirmed beats
    unconfirmed beats unknown, then a known ``gas_used`` wins.  The feed is
    upserted into ``target`` as one batch, and the merged table is stored
    there and returned.  The batch is named after ``folder``; give a
    ``batch_id`` where new deliveries replace older ones in the same folder.
    """
    target = target or new_work_dir(spark, "transactions_latest")
    upsert_transactions(read_table(spark, folder, "chain_transactions"), target, batch_id or input_batch_id(folder))
    return spark.read.schema(LATEST_SCHEMA).parquet(store_merged(spark, target, latest_transactions, LATEST_SCHEMA))


def late_transactions(spark: SparkSession, folder: str, delay: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Rows delivered more than ``delay`` after their block time, with the delay in whole seconds."""
    tx = read_table(spark, folder, "chain_transactions")
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("timestamp")
    limit_us = int(delay / timedelta(microseconds=1))
    return tx.where(lag_us > limit_us).select(
        "chain", "transaction_hash", "timestamp", "ingested_at", F.floor(lag_us / 1_000_000).cast("bigint").alias("delay_seconds")
    )


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes delivered more than once, with how many deliveries are exact repeats."""
    tx = read_table(spark, folder, "chain_transactions")
    whole_row = F.struct(*[F.col(c) for c in TX_COLUMNS])
    return (
        tx.groupBy("chain", "transaction_hash")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.count(F.when(F.col("__confirmed"), 1)).alias("confirmed_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("rows") > 1)
        .select(
            "chain",
            "transaction_hash",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
            "confirmed_rows",
            "first_ingested_at",
            "last_ingested_at",
        )
    )


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose finality status differs between deliveries, from first to final status."""
    tx = read_table(spark, folder, "chain_transactions")
    confirmed = F.col("__confirmed")
    first_order = F.struct(F.col("ingested_at"), -status_rank(confirmed))
    final_order = F.struct(F.col("ingested_at"), status_rank(confirmed), F.col("gas_used").isNotNull())
    return (
        tx.groupBy("chain", "transaction_hash")
        .agg(
            (F.count_distinct(confirmed) + F.max(confirmed.isNull().cast("int"))).alias("statuses"),
            F.min_by(confirmed, first_order).alias("first_status"),
            F.max_by(F.struct(confirmed.alias("s"), F.col("ingested_at").alias("t")), final_order).alias("final"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
        .where(F.col("statuses") >= 2)
        .select(
            "chain",
            "transaction_hash",
            "first_status",
            F.col("final.s").alias("final_status"),
            "first_ingested_at",
            F.col("final.t").alias("final_ingested_at"),
        )
    )
