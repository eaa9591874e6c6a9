"""Streaming ingestion that sets aside rows arriving behind the event-time watermark.

For a row ``r`` the watermark is the greatest block time among rows
delivered strictly before ``r`` (by ``ingested_at``), minus the allowed
lateness; rows delivered at the same instant never make each other late.
Each epoch carries a three-value state forward (the last delivery instant,
the greatest block time before it, and the greatest at it), stored per
epoch so a replayed epoch reads the same state as the first attempt.
Within an epoch, block times are folded per delivery instant first, and
the running maximum over instants is taken per hour and then across hours.  The feed
is expected in delivery order, as files landed in that order are read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chain_trends import schemas
from chain_trends.functions.buckets import MICROS_PER_HOUR
from chain_trends.sources.merged import batch_attempts, read_batches, write_batch
from chain_trends.streaming.feed import epoch_label, run_to_end, table_feed, work_dirs

STATE_SCHEMA = "last_us long, before_last_us long, at_last_us long"
OUTPUT_COLUMNS = ("chain", "transaction_hash", "timestamp", "ingested_at", "watermark")


def _previous_state(spark: SparkSession, state_dir: str, epoch: str) -> tuple[int, int, int] | None:
    """The state left by the latest committed epoch before ``epoch``."""
    earlier = {b: p for b, p in batch_attempts(spark, state_dir).items() if b < epoch}
    if not earlier:
        return None
    row = spark.read.schema(STATE_SCHEMA).parquet(earlier[max(earlier)]).first()
    return None if row is None or row["last_us"] is None else (row["last_us"], row["before_last_us"], row["at_last_us"])


def earlier_maximum(instants: DataFrame) -> DataFrame:
    """Add ``before``: the greatest ``m`` over all earlier instants ``i_us``.

    The running maximum is taken in two levels so that no task walks every
    instant: within each hour of delivery (partitioned by hour), and over
    the hourly maxima (one row per hour of the batch).
    """
    hour = F.floor(F.col("i_us") / MICROS_PER_HOUR)
    keyed = instants.withColumn("hour", hour)
    within = Window.partitionBy("hour").orderBy("i_us").rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("before_in_hour", F.max("m").over(within))
    hours = keyed.groupBy("hour").agg(F.max("m").alias("hour_max"))
    hours = hours.withColumn("before_hour", F.max("hour_max").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)))
    return keyed.join(hours.select("hour", "before_hour"), "hour").select(
        "i_us", "m", F.greatest("before_in_hour", "before_hour").alias("before")
    )


def _greatest(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def _lit_long(value) -> F.Column:
    return F.lit(value).cast("long")


def watermark_step(spark: SparkSession, target: str, lateness_us: int):
    accepted_dir, late_dir, state_dir = f"{target}/accepted", f"{target}/quarantine", f"{target}/_state"

    def step(batch: DataFrame, epoch_id: int) -> None:
        epoch = epoch_label(epoch_id)
        prior = _previous_state(spark, state_dir, epoch)
        rows = batch.withColumn("i_us", F.unix_micros("ingested_at")).withColumn("t_us", F.unix_micros("timestamp"))
        instants = earlier_maximum(rows.groupBy("i_us").agg(F.max("t_us").alias("m")))
        if prior is None:
            carried = _lit_long(None)
        else:
            last, before_last, at_last = prior
            carried = F.when(F.col("i_us") > last, _lit_long(_greatest(before_last, at_last))).otherwise(
                _lit_long(before_last)
            )
        instants = instants.withColumn("wm_us", F.greatest("before", carried) - lateness_us).cache()
        tagged = (
            rows.join(instants.select("i_us", "wm_us"), "i_us")
            .withColumn("watermark", F.timestamp_micros("wm_us"))
        )
        late = F.coalesce(F.col("t_us") < F.col("wm_us"), F.lit(False))
        for folder, keep in ((accepted_dir, ~late), (late_dir, late)):
            write_batch(tagged.where(keep).drop("i_us", "t_us", "wm_us"), folder, epoch)
        summary = instants.agg(
            F.max("i_us").alias("last"), F.max_by("m", "i_us").alias("at"), F.max_by("before", "i_us").alias("before")
        ).first()
        instants.unpersist()
        state = prior
        if summary is not None and summary["last"] is not None:
            last, at, before = summary["last"], summary["at"], summary["before"]
            if prior is not None:
                prior_last, prior_before, prior_at = prior
                if last == prior_last:
                    at, before = _greatest(at, prior_at), _greatest(before, prior_before)
                else:
                    before = _greatest(before, prior_before, prior_at)
            state = (last, before, at)
        write_batch(spark.createDataFrame([state or (None, None, None)], STATE_SCHEMA), state_dir, epoch)

    return step


def read_side(spark: SparkSession, folder: str) -> DataFrame:
    schema = schemas.with_fields(schemas.TRANSACTIONS, watermark=T.TimestampType())
    return read_batches(spark, folder, schema).drop("batch", "attempt")


def stream_late_quarantine(
    spark: SparkSession,
    folder: str,
    allowed_lateness: timedelta = timedelta(minutes=10),
    target: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the feed, writing on-time rows to ``<target>/accepted`` and late ones to ``<target>/quarantine``.

    Answers with the quarantine: every late delivery with the watermark it missed.
    """
    target, checkpoint = work_dirs(spark, "late_quarantine", target, checkpoint)
    lateness_us = int(allowed_lateness / timedelta(microseconds=1))
    run_to_end(table_feed(spark, folder, max_files_per_trigger), watermark_step(spark, target, lateness_us), checkpoint)
    return read_side(spark, f"{target}/quarantine").select(*OUTPUT_COLUMNS)


def accepted_rows(spark: SparkSession, target: str) -> DataFrame:
    return read_side(spark, f"{target}/accepted").drop("watermark")
