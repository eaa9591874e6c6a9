"""Dashboard jobs: daily and hourly activity, rolling senders, top lists, rank movement, retention.

Calls are reduced per recipient (and day, sender or hash as needed) before
they are matched with the registry; the registry and exclusion lists only
ever meet those summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.buckets import utc_day, utc_hour, utc_week
from chain_trends.functions.fees import coin_to_double, fee
from chain_trends.operators import eligibility
from chain_trends.operators.activity import contract_activity
from chain_trends.plans.common import DEFAULT_MINUTES, as_span, load, windows_for
from chain_trends.sources.tables import ChainTables, read_table


def eligible_contracts(tables: ChainTables) -> DataFrame:
    """Distinct ``chain, contract`` keys registered as contracts and on neither list."""
    keys = eligibility.contract_registrations(tables.accounts).select("chain", "contract").distinct()
    return eligibility.drop_excluded(keys, tables)


def eligible_call_keys(tables: ChainTables, *columns) -> DataFrame:
    """Distinct ``chain, contract`` plus ``columns`` over confirmed calls to eligible contracts.

    For measures that count distinct values, registration repeats do not
    matter, so a semi join with the distinct eligible keys is enough.
    """
    calls = eligibility.confirmed(tables.transactions).where(F.col("to_address").isNotNull())
    keyed = calls.select("chain", F.col("to_address").alias("contract"), *columns).distinct()
    return keyed.join(eligible_contracts(tables), ["chain", "contract"], "left_semi")


def daily_activity(tables: ChainTables) -> DataFrame:
    calls = tables.transactions.withColumn("day", utc_day("timestamp"))
    return contract_activity(tables, calls, keys=["day"], by_creation=False).select(
        "chain", "contract", "day", "txns", "active_accounts", "gas_spend"
    )


def daily_contract_activity(spark: SparkSession, folder: str, chains=CHAINS) -> DataFrame:
    """Per eligible contract and UTC day: distinct transactions and senders, and gas spend."""
    return daily_activity(load(spark, folder, chains))


def hourly_chain_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per chain and UTC hour: confirmed transactions, senders, recipients, deployments and gas.

    Gas counts each transaction of the hour once, at its largest fee.
    """
    tx = eligibility.confirmed(read_table(spark, folder, "chain_transactions")).withColumn("hour", utc_hour("timestamp"))
    counts = tx.groupBy("chain", "hour").agg(
        F.count_distinct("transaction_hash").alias("transactions"),
        F.count_distinct("from_address").alias("senders"),
        F.count_distinct("to_address").alias("recipients"),
        F.count_distinct(F.when(F.col("to_address").isNull(), F.col("transaction_hash"))).alias("deployments"),
    )
    per_hash = tx.groupBy("chain", "hour", "transaction_hash").agg(F.max(fee()).alias("fee"))
    gas = per_hash.groupBy("chain", "hour").agg(coin_to_double(F.sum("fee")).alias("gas_spend"))
    return counts.join(gas, ["chain", "hour"], "inner")


def rolling_active_accounts_7d(spark: SparkSession, folder: str, chains=CHAINS) -> DataFrame:
    """Per contract and active UTC day: distinct senders that day and over the trailing seven days.

    A sender counts from each of its days until seven days later, or until
    its next day, when it starts to count anew.  So every sender and every
    hash adds one at the start of such a range and takes one away at its end,
    and a running sum over a contract's days gives the distinct numbers.
    """
    item = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"))
    items = F.explode(F.array(item("account", "from_address"), item("txn", "transaction_hash"))).alias("item")
    seen = eligible_call_keys(load(spark, folder, chains), utc_day("timestamp").alias("day"), items)
    keys = ["chain", "contract", "day"]
    days = Window.partitionBy("chain", "contract", "item").orderBy("day")
    until = F.least(F.date_add("day", 7), F.lead("day").over(days))
    change = lambda day, by: F.struct(day.alias("day"), F.lit(by).alias("by"))
    ranges = seen.withColumn("until", until)
    changes = ranges.select("chain", "contract", "item.kind", F.explode(F.array(change(F.col("day"), 1), change(F.col("until"), -1))).alias("c"))
    changes = changes.select("chain", "contract", "kind", "c.*")
    counted = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value).otherwise(0))
    by_day = changes.groupBy(*keys).agg(
        counted("account", F.when(F.col("by") > 0, 1).otherwise(0)).alias("active_accounts_1d"),
        counted("account", F.col("by")).alias("accounts"),
        counted("txn", F.col("by")).alias("txns"),
    )
    so_far = Window.partitionBy("chain", "contract").orderBy("day")
    return by_day.select(
        *keys, "active_accounts_1d", F.sum("accounts").over(so_far).alias("active_accounts_7d"), F.sum("txns").over(so_far).alias("txns_7d")
    ).where(F.col("active_accounts_1d") > 0)


def top_contracts_by_gas(spark: SparkSession, folder: str, chains=CHAINS, k: int = 10) -> DataFrame:
    """Per chain and UTC day, the ``k`` eligible contracts that spent the most gas.

    The rank filter lets Spark keep only the top ``k`` per partition before
    the shuffle.
    """
    daily = daily_activity(load(spark, folder, chains)).where(F.col("gas_spend").isNotNull())
    order = Window.partitionBy("chain", "day").orderBy(F.col("gas_spend").desc(), F.col("contract").asc())
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("chain", "day", "rank", "contract", "gas_spend", "txns", "active_accounts")
    )


def _window_ranking(tables: ChainTables, calls: DataFrame, side_keys: list[str]) -> DataFrame:
    activity = contract_activity(tables, calls, keys=side_keys, by_creation=False)
    order = Window.partitionBy("chain", *side_keys).orderBy(
        F.col("active_accounts").desc(), F.col("txns").desc(), F.col("contract").asc()
    )
    return activity.withColumn("rank", F.row_number().over(order))


def top_contracts_by_accounts(
    spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None, k: int = 20
) -> DataFrame:
    """Per chain, the ``k`` contracts with the most distinct senders in the window, grown or not."""
    tables = load(spark, folder, chains)
    windows = windows_for(tables, as_span(minutes), as_of)
    ranked = _window_ranking(tables, windows.scan(tables.transactions, "current"), [])
    return ranked.where(F.col("rank") <= k).select("chain", "rank", "contract", "active_accounts", "txns")


def rank_movers(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None, k: int = 50) -> DataFrame:
    """Contracts ranked within ``k`` by distinct senders in either window, with both ranks and the change."""
    tables = load(spark, folder, chains)
    windows = windows_for(tables, as_span(minutes), as_of)
    calls = windows.scan(tables.transactions).withColumn("side", windows.side())
    ranked = _window_ranking(tables, calls, ["side"])
    folded = ranked.groupBy("chain", "contract").agg(
        F.max(F.when(F.col("side") == "current", F.col("rank"))).alias("current_rank"),
        F.max(F.when(F.col("side") == "previous", F.col("rank"))).alias("previous_rank"),
    )
    return folded.where((F.col("current_rank") <= k) | (F.col("previous_rank") <= k)).select(
        "chain",
        "contract",
        "current_rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("current_rank")).alias("rank_change"),
    )


def cohort_retention_weekly(spark: SparkSession, folder: str, chains=CHAINS) -> DataFrame:
    """Per contract and weekly cohort of first-time senders, how many return in each later week.

    Each sender's active weeks on a contract are gathered (at most one per
    week of the span, so bounded by time, not by volume) and its cohort is
    the first of them.
    """
    tables = load(spark, folder, chains)
    sender_weeks = eligible_call_keys(tables, "from_address", utc_week("timestamp").alias("week"))
    per_sender = sender_weeks.groupBy("chain", "contract", "from_address").agg(F.collect_list("week").alias("weeks"))
    cohorts = per_sender.select(
        "chain", "contract", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
    )
    return cohorts.groupBy(
        "chain",
        "contract",
        "cohort_week",
        (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int").alias("week_offset"),
    ).agg(F.count("*").alias("accounts"))
