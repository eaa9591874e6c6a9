"""Window activity jobs: the building blocks of the trend, exposed on their own.

Each takes ``chains`` (default all five), a window (``minutes``; 60 by
default, any positive length here) and ``as_of`` (default the latest block
time of the chosen chains).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.fees import coin_to_double, fee, fee_wei
from chain_trends.functions.growth import percentage_growth
from chain_trends.functions.windows import TrendWindows
from chain_trends.operators import eligibility
from chain_trends.operators.trend import side_activity, windowed_activity
from chain_trends.plans.common import DEFAULT_MINUTES, as_span, chain_list, load, windows_for
from chain_trends.sources.tables import ChainTables, read_table


def eligible_calls(spark: SparkSession, folder: str, chains=CHAINS) -> DataFrame:
    """Confirmed calls to registered contracts that are neither tokens nor NFT collections,
    one row per call and matching registration, with the exact fee."""
    return eligibility.eligible_calls(load(spark, folder, chains))


def transaction_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fee in wei and in native coin of every transaction row, repeats kept."""
    tx = read_table(spark, folder, "chain_transactions")
    return tx.select("chain", "transaction_hash", "ingested_at", fee_wei().alias("fee_wei"), fee().alias("fee"))


def current_activity(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Per contract and creation time: distinct transactions, senders and gas in the current window."""
    tables = load(spark, folder, chains)
    windows = windows_for(tables, as_span(minutes), as_of)
    return side_activity(tables, windows, "current").select(
        "chain", "contract", "created_at", "txns", "active_accounts", "gas_spend"
    )


def previous_activity(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """The same measures over the window before the current one, named ``*_previous``."""
    tables = load(spark, folder, chains)
    windows = windows_for(tables, as_span(minutes), as_of)
    return side_activity(tables, windows, "previous").select(
        "chain", "contract", "created_at", "txns_previous", "active_accounts_previous", "gas_spend_previous"
    )


def window_comparison(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Every contract group active in either window, both sides' measures next to each other.

    Both windows come from one scan and are folded by a group-by, so no
    outer join on a nullable creation time is needed.
    """
    tables = load(spark, folder, chains)
    activity = windowed_activity(tables, windows_for(tables, as_span(minutes), as_of))

    def pick(side: str, value: str):
        return F.max(F.when(F.col("side") == side, F.col(value)))

    return activity.groupBy("chain", "contract", "created_at").agg(
        pick("current", "txns").alias("txns"),
        pick("current", "active_accounts").alias("active_accounts"),
        pick("current", "gas_spend").alias("gas_spend"),
        pick("previous", "txns").alias("txns_previous"),
        pick("previous", "active_accounts").alias("active_accounts_previous"),
        pick("previous", "gas_spend").alias("gas_spend_previous"),
        (F.max(F.col("side") == "current") & F.max(F.col("side") == "previous")).alias("in_both"),
    )


def window_senders(tables: ChainTables, windows: TrendWindows) -> DataFrame:
    """One row per eligible contract and sender of either window, with the windows it was seen in.

    Calls are reduced to these rows before they are matched with the registry.
    """
    calls = eligibility.confirmed(windows.scan(tables.transactions)).where(F.col("to_address").isNotNull())
    senders = calls.groupBy("chain", F.col("to_address").alias("contract"), "from_address").agg(
        F.max(windows.side() == "current").alias("in_current"),
        F.max(windows.side() == "previous").alias("in_previous"),
    )
    contracts = eligibility.contract_registrations(tables.accounts).select("chain", "contract").distinct()
    return eligibility.drop_excluded(senders.join(contracts, ["chain", "contract"], "left_semi"), tables)


def new_and_returning_accounts(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Per contract: senders new in the current window, returning from the previous one, or lost."""
    tables = load(spark, folder, chains)
    eligible = window_senders(tables, windows_for(tables, as_span(minutes), as_of))
    return eligible.groupBy("chain", "contract").agg(
        F.count(F.when(F.col("in_current") & ~F.col("in_previous"), 1)).alias("new_accounts"),
        F.count(F.when(F.col("in_current") & F.col("in_previous"), 1)).alias("returning_accounts"),
        F.count(F.when(~F.col("in_current") & F.col("in_previous"), 1)).alias("lost_accounts"),
    )


def chain_window_summary(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Per chain: confirmed transactions, senders, recipients and gas in both windows, with growth.

    Gas counts each transaction once, at the largest fee among its
    confirmed deliveries, so re-delivered rows do not inflate it.
    """
    chains = chain_list(chains)
    tables = load(spark, folder, chains)
    windows = windows_for(tables, as_span(minutes), as_of)
    rows = eligibility.confirmed(windows.scan(tables.transactions)).withColumn("side", windows.side())
    counts = rows.groupBy("chain", "side").agg(
        F.count_distinct("transaction_hash").alias("transactions"),
        F.count_distinct("from_address").alias("senders"),
        F.count_distinct("to_address").alias("recipients"),
    )
    per_hash = rows.groupBy("chain", "side", "transaction_hash").agg(F.max(fee()).alias("fee"))
    gas = per_hash.groupBy("chain", "side").agg(coin_to_double(F.sum("fee")).alias("gas_spend"))
    per_side = counts.join(gas, ["chain", "side"], "left")

    def pick(side: str, value: str):
        return F.max(F.when(F.col("side") == side, F.col(value)))

    folded = per_side.groupBy("chain").agg(
        *[pick("current", m).alias(m) for m in ("transactions", "senders", "recipients", "gas_spend")],
        *[pick("previous", m).alias(f"{m}_previous") for m in ("transactions", "senders", "recipients", "gas_spend")],
    )
    chain_rows = spark.createDataFrame([(c,) for c in chains], "chain string")
    out = chain_rows.join(folded, "chain", "left").fillna(
        0, ["transactions", "senders", "recipients", "transactions_previous", "senders_previous", "recipients_previous"]
    )
    return out.select(
        "chain",
        "transactions",
        "transactions_previous",
        "senders",
        "senders_previous",
        "recipients",
        "recipients_previous",
        "gas_spend",
        "gas_spend_previous",
        percentage_growth(F.col("transactions"), F.col("transactions_previous"), F.col("transactions_previous")).alias("transactions_growth"),
        percentage_growth(F.col("senders"), F.col("senders_previous"), F.col("senders_previous")).alias("senders_growth"),
        percentage_growth(F.col("gas_spend"), F.col("gas_spend_previous"), F.col("gas_spend_previous")).alias("gas_spend_growth"),
    )
