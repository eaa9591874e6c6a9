"""Jobs over the whole feed read and move it once, and write no more files than hours and tasks."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chain_trends import schemas
from chain_trends.plans import review
from chain_trends.plans.common import load
from chain_trends.session import new_work_dir
from chain_trends.streaming import activity

START = datetime(2024, 1, 5, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up feed: 40 contracts called once an hour, for ten hours, by eight or nine senders each; only half are registered."""
    rows = [
        ("base", f"h{h}-{c}-{s}", 1, f"s{s}", f"0x{c}", None, None, START + timedelta(hours=h, minutes=s), True, START + timedelta(hours=h, minutes=s))
        for h in range(10) for c in range(40) for s in range(8 + (h + c) % 2)
    ]
    accounts = [("base", f"0x{c}", "contract" if c % 4 else "wallet", START, START) for c in range(20)]
    folder = new_work_dir(spark, "test-data-movement")
    for name, content in {"chain_transactions": rows, "chain_accounts": accounts, "token_contracts": [], "nft_collections": []}.items():
        spark.createDataFrame(content, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_minute_table_has_few_files(spark, feed):
    target = new_work_dir(spark, "test-minute-files")
    activity.minute_step(spark, target)(spark.read.parquet(f"{feed}/chain_transactions.parquet"), 0)
    assert activity.read_minute_table(spark, target).agg(F.sum("rows")).first()[0] == 3400
    files = [*Path(target.removeprefix("file:")).glob("minutes/**/*.parquet")]
    assert 10 <= len(files) <= 10 + 8  # ten hours, eight tasks


def test_sessions_do_not_deal_events_out_by_hash(spark, feed):
    events = activity.sender_events(spark.read.parquet(f"{feed}/chain_transactions.parquet"))
    exchanges = [line for line in plan(activity.sessions(events)).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not [line for line in exchanges if "transaction_hash" in line.split("hashpartitioning")[1]]


def test_revisions_deal_values_out_before_windows(spark, feed):
    revised = review.trend_revisions(spark, feed, start=START, end=START + timedelta(hours=10))
    exchanges = [line.split("hashpartitioning")[1] for line in plan(revised).splitlines() if "Exchange hashpartitioning" in line]
    by_value = [line for line in exchanges if "item#" in line]
    assert by_value and not [line for line in by_value if "as_of" in line or "side" in line]
