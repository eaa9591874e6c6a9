"""Jobs that explain a trend result: repeated keys, stage survivors, exclusion reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.growth import percentage_growth
from chain_trends.operators import eligibility
from chain_trends.operators.trend import MIN_ACCOUNTS, windowed_activity
from chain_trends.plans.common import DEFAULT_MINUTES, as_span, chain_list, load, windows_for


def sorted_nulls_last(values: F.Column) -> F.Column:
    """Collect ``values`` of a group ascending with NULL last (``collect_list`` alone drops NULLs)."""
    pairs = F.sort_array(F.collect_list(F.struct(values.isNull().alias("missing"), values.alias("value"))))
    return F.transform(pairs, lambda p: p["value"])


def repeated_groups(activity: DataFrame) -> DataFrame:
    """Contracts with more than one group left in a window of ``activity`` after the thresholds."""
    kept = activity.where(F.col("active_accounts") > MIN_ACCOUNTS)
    return (
        kept.groupBy("chain", "side", "contract")
        .agg(F.count("*").alias("groups"), sorted_nulls_last(F.col("created_at")).alias("created_times"))
        .where(F.col("groups") > 1)
    )


def duplicate_keys(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Contracts with more than one group left in a window after the thresholds: the keys on
    which the trend would fail, reported instead of raised."""
    tables = load(spark, folder, chains)
    return repeated_groups(windowed_activity(tables, windows_for(tables, as_span(minutes), as_of)))


def trend_stage_counts(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Per chain, how many contract groups survive each stage of the minute trend."""
    chains = chain_list(chains)
    tables = load(spark, folder, chains)
    activity = windowed_activity(tables, windows_for(tables, as_span(minutes), as_of))
    is_current = F.col("side") == "current"
    kept = F.col("active_accounts") > MIN_ACCOUNTS

    def kept_value(side_is_current: bool, value: str):
        side = is_current if side_is_current else ~is_current
        return F.max(F.when(side & kept, F.col(value)))

    per_contract = activity.groupBy("chain", "contract").agg(
        F.count(F.when(is_current, 1)).alias("cur"),
        F.count(F.when(~is_current, 1)).alias("prev"),
        F.count(F.when(is_current & kept, 1)).alias("cur_kept"),
        F.count(F.when(~is_current & kept, 1)).alias("prev_kept"),
        kept_value(True, "active_accounts").alias("accounts"),
        kept_value(False, "active_accounts").alias("accounts_previous"),
        kept_value(False, "txns").alias("txns_previous"),
    )
    growth = percentage_growth(F.col("accounts"), F.col("accounts_previous"), F.col("txns_previous"))
    single = (F.col("cur_kept") == 1) & (F.col("prev_kept") == 1)
    per_chain = per_contract.groupBy("chain").agg(
        F.sum("cur").alias("current_groups"),
        F.sum("prev").alias("previous_groups"),
        F.sum("cur_kept").alias("current_kept"),
        F.sum("prev_kept").alias("previous_kept"),
        F.count(F.when((F.col("cur") > 0) & (F.col("prev") > 0), 1)).alias("both_windows"),
        F.count(F.when((F.col("cur_kept") > 0) & (F.col("prev_kept") > 0), 1)).alias("both_kept"),
        F.count(F.when(single & (growth > 0), 1)).alias("growing"),
    )
    columns = ["current_groups", "previous_groups", "current_kept", "previous_kept", "both_windows", "both_kept", "growing"]
    chain_rows = spark.createDataFrame([(c,) for c in chains], "chain string")
    out = chain_rows.join(per_chain, "chain", "left").fillna(0, columns)
    return out.select("chain", *[F.col(c).cast("bigint").alias(c) for c in columns])


def excluded_activity(spark: SparkSession, folder: str, chains=CHAINS, minutes=DEFAULT_MINUTES, as_of=None) -> DataFrame:
    """Per chain and reason, how many current-window rows each eligibility rule removes.

    Each row gets the first reason that applies: unconfirmed, no
    recipient, not a registered contract, a token, a collection; else kept.
    The registry and both lists are folded into one table of distinct keys
    with a flag per source, so each row is matched by a single join that
    never multiplies it.
    """
    tables = load(spark, folder, chains)
    windows = windows_for(tables, as_span(minutes), as_of)
    rows = windows.scan(tables.transactions, "current").select(
        "chain", "transaction_hash", "__confirmed", F.col("to_address").alias("contract")
    )

    def keys(df: DataFrame, source: str) -> DataFrame:
        return df.select("chain", "contract", F.lit(source).alias("source"))

    sources = (
        keys(eligibility.contract_registrations(tables.accounts), "contract")
        .unionByName(keys(tables.tokens.select("chain", F.col("contract_address").alias("contract")), "token"))
        .unionByName(keys(tables.collections.select("chain", F.col("contract_address").alias("contract")), "collection"))
        .where(F.col("contract").isNotNull())
    )
    flags = sources.groupBy("chain", "contract").agg(
        *[F.max(F.when(F.col("source") == s, True)).alias(f"is_{s}") for s in ("contract", "token", "collection")]
    )
    tagged = rows.join(flags, ["chain", "contract"], "left")
    reason = (
        F.when(~F.coalesce(F.col("__confirmed"), F.lit(False)), "unconfirmed")
        .when(F.col("contract").isNull(), "no_recipient")
        .when(F.col("is_contract").isNull(), "not_a_contract")
        .when(F.col("is_token").isNotNull(), "token")
        .when(F.col("is_collection").isNotNull(), "collection")
        .otherwise("kept")
    )
    return tagged.groupBy("chain", reason.alias("reason")).agg(
        F.count("*").alias("rows"), F.count_distinct("transaction_hash").alias("transactions")
    )
