"""Plan shape of the trend, and laws its result must obey."""

from datetime import timedelta

from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.windows import Span
from chain_trends.operators.trend import trend
from chain_trends.plans import trending
from chain_trends.plans.common import load, windows_for
from chain_trends.sources.tables import ChainTables
from tests.conftest import rows_of


def _formatted(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_one_pushed_down_scan_and_no_python(spark, sf):
    plan = _formatted(spark, trending.trending_contracts(spark, sf))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "chain_transactions.parquet" in block]
    assert len(scans) == 1
    scan = scans[0]
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
    read = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "GreaterThan(timestamp," in pushed and "LessThanOrEqual(timestamp," in pushed
    assert "EqualTo(__confirmed,true)" in pushed
    assert "block_number" not in read and "ingested_at" not in read
    assert "EvalPython" not in plan


def test_all_chains_equal_the_union_of_single_chains(spark, sf):
    tables = load(spark, sf, CHAINS)
    windows = windows_for(tables, Span.minutes(119))
    together = sorted(rows_of(trend(tables, windows)), key=str)
    apart = []
    for chain in CHAINS:
        apart += rows_of(trend(tables.for_chains([chain]), windows))
    assert together == sorted(apart, key=str)


def test_shifting_all_times_changes_nothing(spark, sf):
    tables = load(spark, sf, CHAINS)
    windows = windows_for(tables, Span.minutes(119))
    shift = timedelta(days=9, hours=5, minutes=7)
    moved = ChainTables(
        tables.transactions.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 9 DAYS 5 HOURS 7 MINUTES")),
        tables.accounts,
        tables.tokens,
        tables.collections,
    )
    later = windows_for(moved, Span.minutes(119), windows.as_of + shift)
    assert sorted(rows_of(trend(moved, later)), key=str) == sorted(rows_of(trend(tables, windows)), key=str)


def test_row_order_and_partitioning_do_not_matter(spark, sf):
    tables = load(spark, sf, CHAINS)
    windows = windows_for(tables, Span.minutes(119))
    shuffled = ChainTables(
        tables.transactions.repartition(13).orderBy(F.rand(3)),
        tables.accounts.repartition(5).orderBy(F.rand(4)),
        tables.tokens.repartition(3),
        tables.collections.repartition(2),
    )
    assert sorted(rows_of(trend(shuffled, windows)), key=str) == sorted(rows_of(trend(tables, windows)), key=str)
