"""Wallet clusters, and the minute trend counted by cluster instead of by sender.

One actor can spread activity over many wallets that also pay one
another.  Wallets joined by confirmed transfers form a cluster; counting
clusters instead of senders damps growth faked that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.windows import Span
from chain_trends.operators.components import connected_components
from chain_trends.operators.eligibility import confirmed
from chain_trends.operators.trend import windowed_activity, side_by_side, growing, ranked
from chain_trends.plans.common import DEFAULT_MINUTES, load, windows_for
from chain_trends.sources.tables import ChainTables, read_table


def wallet_graph(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct undirected wallet-to-wallet edges ``graph, a, b`` (graph = chain)."""
    wallets = accounts.where(F.col("type") == "wallet").select("chain", "address").distinct()
    pairs = (
        confirmed(transactions)
        .where(F.col("to_address").isNotNull() & (F.col("from_address") != F.col("to_address")))
        .select("chain", F.least("from_address", "to_address").alias("a"), F.greatest("from_address", "to_address").alias("b"))
        .distinct()
    )
    both = pairs.join(wallets.withColumnRenamed("address", "a"), ["chain", "a"], "left_semi").join(
        wallets.withColumnRenamed("address", "b"), ["chain", "b"], "left_semi"
    )
    return both.select(F.col("chain").alias("graph"), "a", "b")


def clusters(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """``chain, address, cluster_id, cluster_size`` for every wallet with at least one edge."""
    members = connected_components(wallet_graph(transactions, accounts))
    sizes = members.groupBy("graph", "component").agg(F.count("*").alias("cluster_size"))
    return members.join(sizes, ["graph", "component"]).select(
        F.col("graph").alias("chain"), F.col("node").alias("address"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets grouped into clusters of wallets that send to one another; the id is the least address."""
    return clusters(read_table(spark, folder, "chain_transactions"), read_table(spark, folder, "chain_accounts"))


def cluster_adjusted_trend(spark: SparkSession, folder: str, chains=CHAINS, minutes: int = DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """The minute trend with active accounts counted as distinct sender clusters.

    Clusters come from the whole feed of the chosen chains; a sender
    without a cluster counts as itself.
    """
    span = Span.minutes(minutes)
    tables = load(spark, folder, chains)
    windows = windows_for(tables, span, as_of)
    owners = clusters(tables.transactions, tables.accounts).select(
        "chain", F.col("address").alias("from_address"), "cluster_id"
    )
    in_windows = windows.scan(tables.transactions)
    relabeled = in_windows.join(owners, ["chain", "from_address"], "left").withColumn(
        "from_address", F.coalesce("cluster_id", "from_address")
    ).drop("cluster_id")
    adjusted = ChainTables(relabeled, tables.accounts, tables.tokens, tables.collections)
    pairs = side_by_side(windowed_activity(adjusted, windows))
    return ranked(growing(pairs)).select(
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
        "rank",
    )
