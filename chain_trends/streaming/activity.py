"""Per-contract minute counts and sender sessions, kept up to date from the feed stream.

Distinct counts cannot be added up across batches, so each epoch stores
what is counted (calls with their minute; events of senders) and the
answers aggregate that.  Late rows simply join those of their own minute,
so nothing is dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chain_trends.functions.buckets import MICROS_PER_DAY, utc_day, utc_hour, utc_minute
from chain_trends.functions.fees import coin_to_double, fee
from chain_trends.operators.eligibility import confirmed
from chain_trends.sources.merged import newest_per_partition, read_batches, read_paths, write_batch
from chain_trends.streaming.feed import epoch_label, run_to_end, table_feed, work_dirs

MINUTE_CALLS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("fee", T.DecimalType(38, 18)),
        T.StructField("day", T.DateType()),
    ]
)
MINUTE_TABLE = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("gas_spend", T.DoubleType()),
        T.StructField("hour", T.TimestampType()),
    ]
)
MINUTE_COLUMNS = ("chain", "contract", "minute", "transactions", "rows", "gas_spend")


def minute_calls(batch: DataFrame) -> DataFrame:
    return confirmed(batch).where(F.col("to_address").isNotNull()).select(
        "chain",
        F.col("to_address").alias("contract"),
        utc_minute("timestamp").alias("minute"),
        "transaction_hash",
        fee().alias("fee"),
        utc_day("timestamp").alias("day"),
    )


def minute_counts(calls: DataFrame) -> DataFrame:
    return calls.groupBy("chain", "contract", "minute").agg(
        F.count_distinct("transaction_hash").alias("transactions"),
        F.count("*").alias("rows"),
        coin_to_double(F.sum("fee")).alias("gas_spend"),
    )


def minute_step(spark: SparkSession, target: str):
    calls_dir, table_dir = f"{target}/calls", f"{target}/minutes"

    def step(batch: DataFrame, epoch_id: int) -> None:
        calls = minute_calls(batch)
        write_batch(calls, calls_dir, epoch_label(epoch_id), partition_by=("day",))
        hours = calls.select("day", utc_hour("minute").alias("hour")).distinct().cache()
        days = [row.day for row in hours.select("day").distinct().collect()]
        stored = read_batches(spark, calls_dir, MINUTE_CALLS).where(F.col("day").isin(days))  # reads only these folders
        touched = stored.withColumn("hour", utc_hour("minute")).join(hours.select("hour"), "hour", "left_semi")
        refreshed = minute_counts(touched).withColumn("hour", utc_hour("minute"))
        # Neighbouring minutes are written together: an hour is a few files, and a busy hour is shared by many tasks.
        write_batch(refreshed.repartitionByRange("hour", "minute", "chain", "contract"), table_dir, epoch_label(epoch_id), partition_by=("hour",))
        hours.unpersist()

    return step


def stream_minute_activity(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per chain, recipient and minute: distinct transactions, rows and gas, counted from the stream.

    After every epoch the minute table is recomputed for the hours the
    epoch touched, from the stored calls of all epochs.
    """
    target, checkpoint = work_dirs(spark, "minute_activity", target, checkpoint)
    run_to_end(table_feed(spark, folder, max_files_per_trigger), minute_step(spark, target), checkpoint)
    return read_minute_table(spark, target)


def read_minute_table(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of every hour of the minute table."""
    table_dir = f"{target}/minutes"
    return read_paths(spark, table_dir, newest_per_partition(spark, table_dir, "hour"), MINUTE_TABLE).select(*MINUTE_COLUMNS)


SENDER_EVENTS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("to_address", T.StringType()),
    ]
)


def sender_events(batch: DataFrame) -> DataFrame:
    return confirmed(batch).select("chain", F.col("from_address").alias("sender"), "timestamp", "transaction_hash", "to_address")


def day_parts(events: DataFrame, gap_us: int) -> DataFrame:
    """``events`` with the start of their session within the UTC ``day``, and whether it may be ``open`` to another day.

    A sender's events are ordered within each day, so no task holds more
    than one day of one sender, however busy it is.  A part is open when it
    begins or ends the sender's day less than the gap from midnight.
    """
    day = Window.partitionBy("chain", "sender", "day")
    in_day = day.orderBy("timestamp")
    t = F.unix_micros("timestamp")
    midnight = F.unix_date("day").cast("bigint") * MICROS_PER_DAY
    timed = events.withColumn("day", utc_day("timestamp")).withColumn("before", F.lag(t).over(in_day))
    starts = timed.withColumn("start", F.when(F.col("before").isNull() | (t - F.col("before") > gap_us), F.col("timestamp")))
    parts = starts.withColumns(
        {
            "part_start": F.max("start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
            "first_time": F.min(t).over(day),
            "last_time": F.max(t).over(day),
            "last_start": F.max("start").over(day),
        }
    )
    from_yesterday = (F.unix_micros("part_start") == F.col("first_time")) & (F.col("first_time") - midnight < gap_us)
    to_tomorrow = (F.col("part_start") == F.col("last_start")) & (midnight + MICROS_PER_DAY - F.col("last_time") <= gap_us)
    return parts.select(*events.columns, "day", "part_start", (from_yesterday | to_tomorrow).alias("open"))


def count_sessions(events: DataFrame, *keys: str) -> DataFrame:
    """End, distinct hashes and distinct contracts of the sessions named by ``chain``, ``sender`` and ``keys``.

    Each hash and contract is counted at its first row in the session.  That
    keeps events where they are if they lie together by some of the keys.
    """

    def first(column: str) -> F.Column:
        return F.row_number().over(Window.partitionBy("chain", "sender", *keys, column).orderBy(column)) == 1

    marked = events.withColumn("new_hash", first("transaction_hash")).withColumn("new_contract", first("to_address"))
    return marked.groupBy("chain", "sender", *keys).agg(
        F.max("timestamp").alias("session_end"),
        F.count_if(F.col("new_hash") & F.col("transaction_hash").isNotNull()).alias("transactions"),
        F.count_if(F.col("new_contract") & F.col("to_address").isNotNull()).alias("contracts"),
    )


def sessions(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions per chain and sender: maximal runs of block times at most ``gap`` apart.

    Sessions that lie within one day are counted where their day was put in
    order.  Only the events of parts near midnight move again: their parts
    are joined into sessions by one row per part.
    """
    gap_us = int(gap / timedelta(microseconds=1))
    parts = day_parts(events.dropna(subset=["chain", "sender", "timestamp"]), gap_us)
    within = count_sessions(parts.where(~F.col("open")), "day", "part_start").withColumnRenamed("part_start", "session_start")
    near = parts.where(F.col("open"))
    in_order = Window.partitionBy("chain", "sender").orderBy("part_start")
    links = near.groupBy("chain", "sender", "day", "part_start").agg(F.max("timestamp").alias("part_end"))
    links = links.withColumn("before", F.lag("part_end").over(in_order))
    starts = F.col("before").isNull() | (F.unix_micros("part_start") - F.unix_micros("before") > gap_us)
    links = links.select(
        "chain", "sender", "part_start", F.max(F.when(starts, F.col("part_start"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("session_start")
    )
    joined = near.join(links, ["chain", "sender", "part_start"]).repartition("chain", "sender", "session_start")
    across = count_sessions(joined, "session_start")
    return within.drop("day").unionByName(across)


def stream_sender_sessions(
    spark: SparkSession,
    folder: str,
    gap: timedelta = timedelta(minutes=30),
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sessions of each sender's confirmed activity, split by gaps over ``gap``, from the stream.

    The stream keeps each sender's events in a table that
    survives restarts; sessions are cut from it, so arrival order never
    matters and a late event can join or merge sessions.
    """
    target, checkpoint = work_dirs(spark, "sender_sessions", target, checkpoint)

    def step(batch: DataFrame, epoch_id: int) -> None:
        write_batch(sender_events(batch), target, epoch_label(epoch_id))

    run_to_end(table_feed(spark, folder, max_files_per_trigger), step, checkpoint)
    events = read_batches(spark, target, SENDER_EVENTS).drop("batch", "attempt")
    return sessions(events, gap).select(
        "chain", "sender", "session_start", "session_end", "transactions", "contracts"
    )
