"""How far the trend can be trusted: what late deliveries change, and whether trending contracts go on growing.

Both jobs tag every transaction row with the whole hours whose windows hold
it, as the trend history does, and aggregate all hours in one plan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.buckets import MICROS_PER_HOUR
from chain_trends.functions.windows import check_minutes, from_micros, latest_block_time, micros
from chain_trends.operators.activity import contract_activity
from chain_trends.operators.eligibility import confirmed, drop_excluded
from chain_trends.operators.trend import MIN_ACCOUNTS, growing, once_in_both, ranked, side_by_side
from chain_trends.plans.common import DEFAULT_MINUTES, load
from chain_trends.plans.history import hour_range, hourly_sides
from chain_trends.sources.tables import ChainTables, read_table

KEYS = ("chain", "contract", "as_of", "side")


def window_items(transactions: DataFrame) -> DataFrame:
    """Every hash and every sender of a confirmed call as a row of its own, those of one contract and value together.

    They are dealt out before windows are told apart and repeats dropped, so
    a task keeps track of its share of the values only.
    """
    item = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"))
    called = confirmed(transactions).where(F.col("to_address").isNotNull())
    return called.select(
        "chain", F.col("to_address").alias("contract"), "timestamp", "ingested_at",
        F.explode(F.array(item("txn", "transaction_hash"), item("account", "from_address"))).alias("item"),
    ).repartition("chain", "contract", "item")


def activity_by_version(tables: ChainTables, items: DataFrame) -> DataFrame:
    """Activity groups of tagged ``items`` in two versions: ``final``, and ``live`` with only what had arrived by ``as_of``.

    Rows and registrations are read once.  Every hash and every sender of a
    window is reduced to one row that says whether it had arrived in time,
    so both versions are counted from the same small groups.
    """
    in_time = F.col("ingested_at") <= F.col("as_of")
    seen = items.groupBy(*KEYS, "item").agg(F.max(in_time).alias("in_time"))
    count = lambda kind, condition: F.count_if((F.col("item.kind") == kind) & condition)
    version = lambda name, condition: F.struct(
        F.lit(name).alias("version"), count("txn", condition).alias("txns"), count("account", condition).alias("active_accounts")
    )
    summary = seen.groupBy(*KEYS).agg(version("final", F.lit(True)).alias("final"), version("live", F.col("in_time")).alias("live"))
    registered = (
        tables.accounts.where(F.col("type") == "contract")
        .groupBy("chain", F.col("address").alias("contract"), F.col("created_timestamp").alias("created_at"))
        .agg(F.min("indexed_at").alias("indexed_at"))
    )
    # Only windows above the threshold can matter, and those are few.
    joined = summary.where(F.col("final.active_accounts") > MIN_ACCOUNTS).join(registered, ["chain", "contract"])
    known = F.when(F.col("indexed_at") <= F.col("as_of"), F.array("final", "live")).otherwise(F.array("final"))
    return drop_excluded(joined, tables).select(*KEYS, "created_at", F.explode(known).alias("v")).select(*KEYS, "created_at", "v.*")


def revisions(tables: ChainTables, minutes: int, start: datetime, end: datetime) -> DataFrame:
    """The contracts of the live and the final trend at every whole hour of ``[start, end)``, side by side."""
    activity = activity_by_version(tables, hourly_sides(window_items(tables.transactions), minutes, start, end))
    pairs = side_by_side(activity.withColumn("gas_spend", F.lit(None).cast("double")), keys=("as_of", "version"))
    trends = ranked(growing(pairs), ("as_of", "version", "chain"))

    def of(version: str, column: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.col(column)))

    measures = {"active_accounts": "active_accounts", "accounts_growth": "accounts_percentage_growth", "rank": "rank"}
    both = trends.groupBy("as_of", "chain", "contract").agg(
        *[of(version, column).alias(f"{version}_{name}") for name, column in measures.items() for version in ("live", "final")]
    )
    outcome = F.when(F.col("final_rank").isNull(), "live_only").when(F.col("live_rank").isNull(), "final_only").otherwise("both")
    names = [f"{version}_{name}" for name in measures for version in ("live", "final")]
    return both.select("as_of", "chain", "contract", outcome.alias("outcome"), *names)


def trend_revisions(
    spark: SparkSession, folder: str, minutes: int = DEFAULT_MINUTES, chains=CHAINS, start=None, end=None
) -> DataFrame:
    """Each hour's trend as it could be answered at that hour, next to the trend once all late deliveries are in.

    The live trend counts only transaction rows ingested, and accounts
    indexed, by the hour itself; the token and collection lists carry no
    time and apply whole.  ``outcome`` tells whether a contract is in both
    trends, ``live_only`` or ``final_only``.  The default range is the event span.
    """
    check_minutes(minutes)
    tables = load(spark, folder, chains)
    return revisions(tables, minutes, *hour_range(tables, start, end))


def outcomes(tables: ChainTables, minutes: int, start: datetime, end: datetime) -> DataFrame:
    """Every contract active in both windows of an hour, whether it trends, and its accounts in the window after."""
    activity = contract_activity(tables, hourly_sides(tables.transactions, minutes, start, end, ahead=True), keys=["as_of", "side"])

    def of(side: str, value: Column) -> Column:
        counts = F.col("side") == side
        return F.when(counts if side == "next" else counts & (F.col("active_accounts") > MIN_ACCOUNTS), value)

    accounts = F.col("active_accounts")
    windows = activity.groupBy("as_of", "chain", "contract").agg(
        F.count(of("current", accounts)).alias("current_groups"),
        F.count(of("previous", accounts)).alias("previous_groups"),
        F.max(of("current", accounts)).alias("active_accounts"),
        F.max(of("previous", accounts)).alias("active_accounts_previous"),
        F.coalesce(F.max(of("next", accounts)), F.lit(0)).alias("next_accounts"),
    )
    # Growth is measured against a positive number of transactions, so it is positive when the accounts grew.
    return windows.where(once_in_both(F.lit(True))).withColumn("trending", F.col("active_accounts") > F.col("active_accounts_previous"))


def trend_backtest(
    spark: SparkSession, folder: str, minutes: int = DEFAULT_MINUTES, chains=CHAINS, start=None, end=None
) -> DataFrame:
    """Whether trending contracts go on growing, against equally active ones that do not trend.

    A case is a contract above the activity threshold in both windows of a
    whole hour.  Its accounts in the window that follows are compared with
    those of the current window (``grew_next``) and of the one before
    (``above_previous``).  Hours whose following window is not over yet are
    left out.  One row per chain and ``trending``.
    """
    check_minutes(minutes)
    tables = load(spark, folder, chains)
    start, end = hour_range(tables, start, end)
    last = latest_block_time(read_table(spark, folder, "chain_transactions")) - timedelta(minutes=minutes)
    end = min(end, from_micros(micros(last) // MICROS_PER_HOUR * MICROS_PER_HOUR + MICROS_PER_HOUR))
    counted = outcomes(tables, minutes, start, end).groupBy("chain", "trending").agg(
        F.count("*").alias("cases"),
        F.count_if(F.col("next_accounts") > F.col("active_accounts")).alias("grew_next"),
        F.count_if(F.col("next_accounts") > F.col("active_accounts_previous")).alias("above_previous"),
    )
    shares = {f"{name}_share": F.col(name) / F.col("cases") for name in ("grew_next", "above_previous")}
    return counted.withColumns(shares)
