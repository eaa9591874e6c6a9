"""Streaming jobs: final tables equal their batch definitions, across stops and restarts."""

import pytest
from pyspark.sql import functions as F

from chain_trends.plans import streaming_sql
from chain_trends.session import new_work_dir
from chain_trends.sources.tables import read_table
from chain_trends.streaming import activity, ingest, late
from chain_trends.streaming.feed import feed_stream
from tests.conftest import assert_matches_sql, rows_of


@pytest.fixture(scope="module")
def landing(spark, odd):
    """The odd-rows feed landed as six files in delivery order, as a feed would arrive."""
    rows = read_table(spark, odd, "chain_transactions")
    folder = new_work_dir(spark, "test-landing")
    cuts = ["2024-01-15", "2024-02-01", "2024-02-15", "2024-02-27", "2024-02-29"]
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = rows
        if lo:
            part = part.where(F.col("ingested_at") >= lo)
        if hi:
            part = part.where(F.col("ingested_at") < hi)
        part.coalesce(1).write.parquet(f"{folder}/part-{i}")
    return folder


def test_ingest_survives_restart(spark, odd, landing):
    from chain_trends.streaming.feed import run_to_end

    target = new_work_dir(spark, "test-ingest")
    checkpoint = new_work_dir(spark, "test-ingest-ck")
    arriving = new_work_dir(spark, "test-arriving")
    for i in range(3):
        spark.read.parquet(f"{landing}/part-{i}").write.parquet(f"{arriving}/part-{i}")
    run_to_end(feed_stream(spark, arriving + "/*", 1), ingest.merge_step(target), checkpoint)
    for i in range(3, 6):
        spark.read.parquet(f"{landing}/part-{i}").write.parquet(f"{arriving}/part-{i}")
    run_to_end(feed_stream(spark, arriving + "/*", 1), ingest.merge_step(target), checkpoint)
    assert_matches_sql(ingest.read_merged_transactions(spark, target), odd, streaming_sql.TRANSACTIONS_STREAM_INGEST_SQL)
    stored = ingest.ingest(spark, feed_stream(spark, arriving + "/*", 1), target, checkpoint)
    assert_matches_sql(stored, odd, streaming_sql.TRANSACTIONS_STREAM_INGEST_SQL)
    assert all("/merged/" in file and "/chain=" in file and "/day=" in file for file in stored.inputFiles())


def test_replayed_epoch_is_not_counted_twice(spark, odd, landing):
    target = new_work_dir(spark, "test-replay")
    step = ingest.merge_step(target)
    step(spark.read.parquet(f"{landing}/part-0"), 0)
    step(spark.read.parquet(f"{landing}/part-1"), 1)
    step(spark.read.parquet(f"{landing}/part-1"), 1)
    merged = ingest.read_merged_transactions(spark, target)
    assert merged.agg(F.sum("deliveries")).first()[0] == spark.read.parquet(f"{landing}/part-[0-1]").count()


def test_ingest_default_matches_sql(spark, sf):
    assert_matches_sql(ingest.transactions_stream_ingest(spark, sf), sf, streaming_sql.TRANSACTIONS_STREAM_INGEST_SQL)


def test_late_quarantine_in_batches_matches_sql(spark, odd, landing):
    from chain_trends.streaming.feed import run_to_end

    target = new_work_dir(spark, "test-late")
    checkpoint = new_work_dir(spark, "test-late-ck")
    run_to_end(feed_stream(spark, landing + "/*", 1), late.watermark_step(spark, target, 600_000_000), checkpoint)
    got = late.read_side(spark, f"{target}/quarantine").select(*late.OUTPUT_COLUMNS)
    assert_matches_sql(got, odd, streaming_sql.STREAM_LATE_QUARANTINE_SQL)
    total = late.accepted_rows(spark, target).count() + got.count()
    assert total == read_table(spark, odd, "chain_transactions").count()


def test_late_default_matches_sql(spark, sf):
    assert_matches_sql(late.stream_late_quarantine(spark, sf), sf, streaming_sql.STREAM_LATE_QUARANTINE_SQL)


def test_minute_activity_in_batches(spark, odd, landing):
    from chain_trends.streaming.feed import run_to_end

    target = new_work_dir(spark, "test-minutes")
    checkpoint = new_work_dir(spark, "test-minutes-ck")
    run_to_end(feed_stream(spark, landing + "/*", 2), activity.minute_step(spark, target), checkpoint)
    got = activity.read_minute_table(spark, target)
    assert_matches_sql(got, odd, streaming_sql.STREAM_MINUTE_ACTIVITY_SQL)


def test_minute_activity_default_matches_sql(spark, sf):
    assert_matches_sql(activity.stream_minute_activity(spark, sf), sf, streaming_sql.STREAM_MINUTE_ACTIVITY_SQL)


def test_sessions_match_sql(spark, sf):
    assert_matches_sql(activity.stream_sender_sessions(spark, sf), sf, streaming_sql.STREAM_SENDER_SESSIONS_SQL)


def test_sessions_cross_days_and_gaps(spark):
    from datetime import datetime

    from chain_trends.streaming.activity import sessions

    # made-up events: one sender with a session crossing midnight, a 31-minute gap, a repeat and a second sender
    times = [
        ("e", "a", datetime(2024, 1, 1, 23, 40), "h1", "c1"),
        ("e", "a", datetime(2024, 1, 2, 0, 5), "h2", "c2"),
        ("e", "a", datetime(2024, 1, 2, 0, 5), "h2", "c2"),
        ("e", "a", datetime(2024, 1, 2, 0, 35), "h3", "c1"),
        ("e", "a", datetime(2024, 1, 2, 1, 6), "h4", None),
        ("e", "a", datetime(2024, 1, 3, 1, 6), "h5", "c1"),
        ("e", "b", datetime(2024, 1, 2, 0, 35), "h6", "c1"),
    ]
    df = spark.createDataFrame(times, "chain string, sender string, timestamp timestamp, transaction_hash string, to_address string")
    got = sorted(rows_of(sessions(df).select("chain", "sender", "session_start", "session_end", "transactions", "contracts")))
    assert got == [
        ("e", "a", datetime(2024, 1, 1, 23, 40), datetime(2024, 1, 2, 0, 35), 3, 2),
        ("e", "a", datetime(2024, 1, 2, 1, 6), datetime(2024, 1, 2, 1, 6), 1, 0),
        ("e", "a", datetime(2024, 1, 3, 1, 6), datetime(2024, 1, 3, 1, 6), 1, 1),
        ("e", "b", datetime(2024, 1, 2, 0, 35), datetime(2024, 1, 2, 0, 35), 1, 1),
    ]
