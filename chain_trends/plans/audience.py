"""Who is behind a contract's growth: few busy senders, users of other contracts, or a fresh launch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.buckets import MICROS_PER_DAY
from chain_trends.operators.eligibility import confirmed, contract_registrations, drop_excluded
from chain_trends.operators.trend import trend
from chain_trends.plans.activity import window_senders
from chain_trends.plans.common import DEFAULT_MINUTES, as_span, load, windows_for

CONTRACT = ["chain", "contract"]
PREFIX = 5
"""Characters of an address that split equally busy senders: ``0x`` and three random digits."""


def busiest(senders: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per contract, the first ``quota`` senders by transactions (``sent``) descending, then address.

    Senders are first counted by transactions and address prefix.  Only
    these counts are ordered per contract; senders are ordered within one
    count and prefix, so no task sorts all senders of a popular contract.
    """
    cell = [*CONTRACT, "sent", "prefix"]
    placed = senders.withColumn("prefix", F.substring("from_address", 1, PREFIX))
    before = Window.partitionBy(*CONTRACT).orderBy(F.desc("sent"), "prefix").rowsBetween(Window.unboundedPreceding, -1)
    cells = placed.groupBy(*cell).agg(F.count("*").alias("size")).withColumn("ahead", F.coalesce(F.sum("size").over(before), F.lit(0)))
    open_cells = cells.join(quotas, CONTRACT).where(F.col("ahead") < F.col("quota"))
    within = Window.partitionBy(*cell).orderBy("from_address")
    ordered = placed.join(open_cells, cell).withColumn("place", F.col("ahead") + F.row_number().over(within))
    return ordered.where(F.col("place") <= F.col("quota")).select(*CONTRACT, "from_address")


def sender_concentration(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Per trending contract, the share of its current transactions sent by its top 1% of senders.

    The top 1% is rounded up to whole senders; a transaction hash shared by
    two of them counts once.  Fails where the trend fails on repeated keys.
    """
    tables = load(spark, folder, chains)
    windows = windows_for(tables, as_span(minutes), as_of)
    trending = trend(tables, windows).select(
        *CONTRACT, "txns", "active_accounts", F.ceil(F.col("active_accounts") / 100).cast("bigint").alias("top_senders")
    )
    calls = confirmed(windows.scan(tables.transactions, "current")).where(F.col("from_address").isNotNull())
    sent = calls.select("chain", F.col("to_address").alias("contract"), "from_address", "transaction_hash").distinct()
    sent = sent.join(trending.select(*CONTRACT), CONTRACT, "left_semi")
    senders = sent.groupBy(*CONTRACT, "from_address").agg(F.count("transaction_hash").alias("sent"))
    top = busiest(senders, trending.select(*CONTRACT, F.col("top_senders").alias("quota")))
    top_txns = (
        sent.join(top, [*CONTRACT, "from_address"], "left_semi")
        .groupBy(*CONTRACT).agg(F.count_distinct("transaction_hash").alias("top_txns"))
    )
    return trending.join(top_txns, CONTRACT).select(
        *CONTRACT, "txns", "active_accounts", "top_senders", "top_txns", (F.col("top_txns") / F.col("txns")).alias("top_share")
    )


def growth_sources(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Per trending contract, which contracts its new accounts used in the previous window.

    An account that used several contracts counts under each; those that
    used none are counted on a row without ``source_contract``.
    """
    tables = load(spark, folder, chains)
    windows = windows_for(tables, as_span(minutes), as_of)
    senders = window_senders(tables, windows).where(F.col("from_address").isNotNull())
    new = senders.where(F.col("in_current") & ~F.col("in_previous")).join(
        trend(tables, windows).select(*CONTRACT), CONTRACT, "left_semi"
    ).select(*CONTRACT, "from_address")
    used = senders.where("in_previous").select("chain", F.col("contract").alias("source_contract"), "from_address")
    sources = new.join(used, ["chain", "from_address"], "left").groupBy(*CONTRACT, "source_contract").agg(F.count("*").alias("accounts"))
    totals = new.groupBy(*CONTRACT).agg(F.count("*").alias("new_accounts"))
    return sources.join(totals, CONTRACT).select(
        *CONTRACT, "source_contract", "accounts", "new_accounts", (F.col("accounts") / F.col("new_accounts")).alias("share")
    )


def launch_adoption(spark: SparkSession, folder: str, chains=CHAINS) -> DataFrame:
    """Per contract created within the feed's time span and day of its age: transactions, senders, and senders so far.

    A contract's creation is its earliest registered one; calls before it
    do not count.  Ages are full 24-hour periods.
    """
    tables = load(spark, folder, chains)
    created = contract_registrations(tables.accounts).groupBy(*CONTRACT).agg(F.min("created_at").alias("created_at"))
    first = tables.transactions.groupBy("chain").agg(F.min("timestamp").alias("first"))
    launches = drop_excluded(created.join(first, "chain").where(F.col("created_at") >= F.col("first")).drop("first"), tables)
    age = F.floor((F.unix_micros("timestamp") - F.unix_micros("created_at")) / MICROS_PER_DAY).cast("int")
    calls = confirmed(tables.transactions).select(
        "chain", F.col("to_address").alias("contract"), "from_address", "transaction_hash", "timestamp"
    )
    aged = calls.join(launches, CONTRACT).where(F.col("timestamp") >= F.col("created_at")).withColumn("age_days", age)
    keys = [*CONTRACT, "created_at", "age_days"]
    daily = aged.groupBy(*keys).agg(
        F.count_distinct("transaction_hash").alias("txns"), F.count_distinct("from_address").alias("active_accounts")
    )
    joined = aged.where(F.col("from_address").isNotNull()).groupBy(*CONTRACT, "from_address").agg(F.min("age_days").alias("age_days"))
    new = joined.groupBy(*CONTRACT, "age_days").agg(F.count("*").alias("new_accounts"))
    so_far = Window.partitionBy(*CONTRACT).orderBy("age_days")  # one row per day of age
    return (
        daily.join(new, [*CONTRACT, "age_days"], "left").fillna(0, ["new_accounts"])
        .withColumn("accounts_to_date", F.sum("new_accounts").over(so_far))
        .select(*keys, "txns", "active_accounts", "new_accounts", "accounts_to_date")
    )
