"""Approximate jobs for cheap dashboards at scale.

Distinct counts use HyperLogLog sketches, which merge partial sketches per
partition instead of shuffling every distinct value; quantiles use Spark's mergeable percentile summaries.
Row sets and exact counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.buckets import utc_day, utc_hour
from chain_trends.operators.activity import contract_activity, distinct_count
from chain_trends.operators.eligibility import confirmed
from chain_trends.operators.trend import side_by_side, growing
from chain_trends.plans.common import DEFAULT_MINUTES, as_span, load, windows_for
from chain_trends.plans.diagnostics import repeated_groups
from chain_trends.session import new_work_dir
from chain_trends.sources.tables import read_table

DAILY_BITS = 14
"""Sketch size for per-contract daily senders: a standard error of 0.8% (bound: 5%)."""

FINE_BITS = 16
"""Sketch size where the bound is 2%: a standard error of 0.4%."""

QUANTILE_ACCURACY = 10_000
"""Rank error at most n / 10,000, well inside the 1% bound."""


def approx_daily_active_accounts(spark: SparkSession, folder: str, chains=CHAINS) -> DataFrame:
    """Per eligible contract and UTC day: estimated distinct senders and exact distinct transactions.

    The sketch and the exact count are separate aggregations: in one
    aggregation the exact distinct count would make Spark expand every row
    and carry a sketch buffer through both halves.  Only distinct counts
    are asked for, so a semi join with the eligible contract keys replaces
    the registry join.
    """
    from chain_trends.plans.dashboards import eligible_contracts

    tables = load(spark, folder, chains)
    calls = confirmed(tables.transactions).where(F.col("to_address").isNotNull())
    keys = ["chain", "contract", "day"]
    keyed = calls.select(
        "chain", F.col("to_address").alias("contract"), utc_day("timestamp").alias("day"), "from_address", "transaction_hash"
    )
    senders = keyed.groupBy(*keys).agg(distinct_count("from_address", DAILY_BITS).alias("active_accounts_approx"))
    txns = keyed.groupBy(*keys).agg(F.count_distinct("transaction_hash").alias("txns"))
    daily = senders.join(txns, keys, "inner")
    return daily.join(eligible_contracts(tables), ["chain", "contract"], "left_semi")


def approx_chain_daily_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and UTC day: estimated distinct confirmed senders, exact distinct transactions."""
    tx = confirmed(read_table(spark, folder, "chain_transactions"))
    return tx.groupBy("chain", utc_day("timestamp").alias("day")).agg(
        distinct_count("from_address", FINE_BITS).alias("senders_approx"),
        F.count_distinct("transaction_hash").alias("transactions"),
    )


def gas_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and UTC hour: exact row count and approximate median, p90 and p99 gas price (wei)."""
    tx = confirmed(read_table(spark, folder, "chain_transactions")).where(F.col("gas_price").isNotNull())
    q = F.percentile_approx(F.col("gas_price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = tx.groupBy("chain", utc_hour("timestamp").alias("hour")).agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("chain", "hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_recipients(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Per chain and UTC day, recipients taking more than ``share`` of confirmed rows.

    Counts per recipient are combined on the map side before the shuffle,
    so even the hottest recipient costs one partial row per task; they are
    exact, which meets every error bound of the approximate definition.
    """
    tx = confirmed(read_table(spark, folder, "chain_transactions")).where(F.col("to_address").isNotNull())
    per_address = tx.groupBy("chain", utc_day("timestamp").alias("day"), F.col("to_address").alias("address")).agg(
        F.count("*").alias("rows_approx")
    )
    totals = per_address.groupBy("chain", "day").agg(F.sum("rows_approx").alias("n"))
    return (
        per_address.join(totals, ["chain", "day"], "inner")
        .where(F.col("rows_approx") > F.col("n") * share)
        .select("chain", "day", "address", "rows_approx", (F.col("rows_approx") / F.col("n")).alias("share"))
    )


def approx_trending_contracts(
    spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None, repeated_keys: str | None = None
) -> DataFrame:
    """The trend with estimated distinct counts, for very long windows and many chains.

    Any window length is allowed (minutes, or a period name).  Contracts
    with repeated keys do not fail the job: they have no row, and are
    written to the new folder ``repeated_keys`` (default: one in the shared
    folder) with the columns of ``duplicate_keys``.
    """
    work = new_work_dir(spark, "approx_trend")
    tables = load(spark, folder, chains)
    windows = windows_for(tables, as_span(minutes), as_of)
    calls = windows.scan(tables.transactions).withColumn("side", windows.side())
    contract_activity(tables, calls, keys=["side"], sketch_bits=FINE_BITS).write.parquet(f"{work}/activity")
    activity = spark.read.parquet(f"{work}/activity")
    repeated_groups(activity).write.parquet(repeated_keys or f"{work}/repeated_keys")
    result = growing(side_by_side(activity), fail_on_repeats=False)
    return result.select(
        "chain",
        "contract",
        "txns",
        "active_accounts",
        "gas_spend",
        "txns_previous",
        "active_accounts_previous",
        "gas_spend_previous",
        "accounts_percentage_growth",
        "txns_percentage_growth",
        "gas_spend_percentage_growth",
    )
