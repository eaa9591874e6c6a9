"""The minute trend kept up to date from the transaction stream, one snapshot per closed minute.

Every epoch appends its rows to an ingested table and works out which
snapshot instants its rows can change: a row at ``t`` sits in the windows
of the instants in ``[t, t + 2N)``.  All snapshots of the hours holding
those instants are recomputed from the ingested table in one plan and
stored as a new version of those hours, with a marker row per hour so an
hour whose snapshots became empty still replaces its older version.
Readers take the newest version of each hour.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chain_trends import CHAINS, schemas
from chain_trends.functions.buckets import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_day, utc_hour
from chain_trends.functions.windows import check_minutes
from chain_trends.operators.sliding import sliding_trend
from chain_trends.operators.trend import ranked
from chain_trends.plans.common import DEFAULT_MINUTES, chain_list, load
from chain_trends.plans.history import HISTORY_COLUMNS, HISTORY_SCHEMA, rows_near
from chain_trends.sources.merged import newest_per_partition, read_batches, read_paths, write_batch
from chain_trends.sources.tables import ChainTables
from chain_trends.streaming.feed import epoch_label, run_to_end, table_feed, work_dirs

INGESTED_SCHEMA = schemas.with_fields(schemas.TRANSACTIONS, day=T.DateType())
SNAPSHOT_SCHEMA = schemas.with_fields(HISTORY_SCHEMA, as_of_hour=T.TimestampType())


def affected_hours(batch: DataFrame, minutes: int, step_us: int) -> DataFrame:
    """Hours holding an instant (a multiple of the step) whose windows a row of ``batch`` falls in."""
    n_us = minutes * 60_000_000
    t = F.unix_micros("timestamp")
    first = F.ceil(t / step_us).cast("bigint") * step_us
    last = F.floor((t + 2 * n_us - 1) / step_us).cast("bigint") * step_us
    first_hour = F.floor(first / MICROS_PER_HOUR).cast("bigint") * MICROS_PER_HOUR
    last_hour = F.floor(F.greatest(first, last) / MICROS_PER_HOUR).cast("bigint") * MICROS_PER_HOUR
    hours = batch.select(F.explode(F.sequence(first_hour, last_hour, F.lit(MICROS_PER_HOUR))).alias("h")).distinct()
    return hours.select(F.timestamp_micros("h").alias("as_of_hour"))


def trend_snapshots(tables: ChainTables, minutes: int, step_us: int, hours: DataFrame) -> DataFrame:
    """The trend at every instant of the ``hours`` (a column ``as_of_hour``), from the rows that their windows hold."""
    near = replace(tables, transactions=rows_near(tables.transactions, hours, minutes))
    trend = sliding_trend(near, minutes, step_us)
    instants = trend.withColumn("t", F.explode(F.sequence("at", F.col("until") - step_us, F.lit(step_us))))
    wanted = instants.withColumn("as_of", F.timestamp_micros("t")).withColumn("as_of_hour", utc_hour("as_of")).join(hours, "as_of_hour", "left_semi")
    return ranked(wanted, ("as_of", "chain")).select(*HISTORY_COLUMNS, "as_of_hour")


def update_step(spark: SparkSession, base: ChainTables, chains: list[str], target: str, minutes: int, step_us: int):
    ingested_dir, snapshot_dir = f"{target}/ingested", f"{target}/snapshots"
    n_us = minutes * 60_000_000

    def step(batch: DataFrame, epoch_id: int) -> None:
        epoch = epoch_label(epoch_id)
        write_batch(batch.withColumn("day", utc_day("timestamp")), ingested_dir, epoch, partition_by=("day",))
        if batch.isEmpty():
            return
        hours = affected_hours(batch, minutes, step_us).cache()
        reach = F.timestamp_micros(F.unix_micros("as_of_hour") - 2 * n_us)
        days = hours.select(F.explode(F.sequence(utc_day(reach), utc_day("as_of_hour"))).alias("day")).distinct()
        ingested = read_batches(spark, ingested_dir, INGESTED_SCHEMA).drop("batch", "attempt")
        ingested = ingested.where(F.col("day").isin([row.day for row in days.collect()]))  # reads only these folders
        tables = ChainTables(ingested.where(F.col("chain").isin(chains)), base.accounts, base.tokens, base.collections)
        snapshots = trend_snapshots(tables, minutes, step_us, hours)
        markers = hours.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields], "as_of_hour"
        )
        out = snapshots.select(*[f.name for f in HISTORY_SCHEMA.fields], "as_of_hour").unionByName(markers)
        # Neighbouring instants are written together, so an hour is a few files however many tasks ran before.
        write_batch(out.repartitionByRange("as_of_hour", "as_of", "chain"), snapshot_dir, epoch, partition_by=("as_of_hour",))
        hours.unpersist()

    return step


def read_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of every hour, limited to instants within the ingested block times."""
    snapshot_dir, ingested_dir = f"{target}/snapshots", f"{target}/ingested"
    newest = read_paths(spark, snapshot_dir, newest_per_partition(spark, snapshot_dir, "as_of_hour"), SNAPSHOT_SCHEMA)
    span = read_batches(spark, ingested_dir, INGESTED_SCHEMA).agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    current = newest.where(F.col("contract").isNotNull())
    return current.crossJoin(span).where(F.col("as_of").between(F.col("lo"), F.col("hi"))).select(*HISTORY_COLUMNS)


def stream_trend_updates(
    spark: SparkSession,
    folder: str,
    minutes: int = DEFAULT_MINUTES,
    chains=CHAINS,
    step_minutes: int = 1,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Minute-trend snapshots at every whole ``step_minutes`` instant of the streamed feed.

    The account and exclusion tables are read once as static tables; late
    rows correct every snapshot whose windows they fall in.
    """
    check_minutes(minutes)
    target, checkpoint = work_dirs(spark, "trend_updates", target, checkpoint)
    chains = chain_list(chains)
    base = load(spark, folder, chains)
    step = update_step(spark, base, chains, target, minutes, step_minutes * MICROS_PER_MINUTE)
    run_to_end(table_feed(spark, folder, max_files_per_trigger), step, checkpoint)
    return read_snapshots(spark, target)
