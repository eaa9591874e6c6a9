"""The trend jobs against their expected-result SQL, plus argument checks."""

import pytest

from chain_trends.plans import trending
from chain_trends.sources.tables import ChainTables


@pytest.mark.parametrize("minutes", [0, -1, 120, 500, 1.5, "60", True])
def test_minutes_rejected_before_reading(spark, minutes):
    with pytest.raises(ValueError):
        trending.trending_contracts(spark, "/nonexistent", minutes=minutes)


def test_unknown_period_rejected(spark):
    with pytest.raises(ValueError):
        trending.period_report(spark, "/nonexistent", "year")


def test_119_minutes_accepted(spark, sf):
    assert trending.trending_contracts(spark, sf, minutes=119).columns[-1] == "rank"


def test_repeated_key_fails(spark):
    from datetime import datetime
    from decimal import Decimal

    from chain_trends.functions.windows import Span, TrendWindows
    from chain_trends.operators.trend import trend
    from chain_trends.sources.tables import ChainTables
    from chain_trends import schemas

    # made-up rows: contract 0xc registered twice with different creation times, 6 senders per window
    rows = [
        ("ethereum", f"h{w}{i}", 1, f"s{i}", "0xc", Decimal(21000), Decimal(10**9),
         datetime(2024, 1, 1, 11 if w else 10, 30), True, datetime(2024, 1, 2))
        for w in (0, 1)
        for i in range(6 + w)
    ]
    accounts = [("ethereum", "0xc", "contract", datetime(2023, 1, 1), datetime(2023, 1, 2)),
                ("ethereum", "0xc", "contract", datetime(2023, 6, 1), datetime(2023, 6, 2))]
    tables = ChainTables(
        spark.createDataFrame(rows, schemas.TRANSACTIONS),
        spark.createDataFrame(accounts, schemas.ACCOUNTS),
        spark.createDataFrame([], schemas.TOKENS),
        spark.createDataFrame([], schemas.COLLECTIONS),
    )
    windows = TrendWindows.ending(datetime(2024, 1, 1, 12), Span.minutes(60))
    with pytest.raises(Exception, match="more than one group"):
        trend(tables, windows).collect()


def test_day_partitions_are_pruned(spark, sf):
    from chain_trends.functions.buckets import utc_day
    from chain_trends.session import new_work_dir
    from chain_trends.sources.tables import read_table

    # the feed stored partitioned by day, as a large deployment keeps it
    folder = new_work_dir(spark, "test-partitioned")
    read_table(spark, sf, "chain_transactions").withColumn("day", utc_day("timestamp")).write.partitionBy("day").parquet(
        f"{folder}/chain_transactions.parquet"
    )
    for name in ("chain_accounts", "token_contracts", "nft_collections"):
        read_table(spark, sf, name).write.parquet(f"{folder}/{name}.parquet")
    partitioned = ChainTables(
        spark.read.parquet(f"{folder}/chain_transactions.parquet"),
        *[spark.read.parquet(f"{folder}/{n}.parquet") for n in ("chain_accounts", "token_contracts", "nft_collections")],
    )
    from chain_trends.functions.windows import Span
    from chain_trends.plans.common import windows_for
    from chain_trends.operators.trend import trend

    windows = windows_for(partitioned, Span.minutes(60))
    result = trend(partitioned, windows)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    want = trending.trending_contracts(spark, sf, as_of=windows.as_of)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, want.collect()))
