"""Further views of the trend: gas growth leaders, and contracts entering the trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.growth import percentage_growth
from chain_trends.functions.windows import Span, ts_lit
from chain_trends.operators.trend import repeated_key_error, side_by_side, windowed_activity
from chain_trends.plans.common import DEFAULT_MINUTES, load, windows_for
from chain_trends.plans.history import hour_range, trend_backfill_hourly


def gas_growth_leaders(
    spark: SparkSession, folder: str, chains=CHAINS, minutes: int = DEFAULT_MINUTES, as_of=None, k: int = 20
) -> DataFrame:
    """Per chain, the ``k`` contracts whose gas spend grew most between the two minute windows.

    Eligibility, the more-than-5-senders thresholds and the failure on a
    repeated contract are the minute trend's; growth is measured against the
    contract's own previous gas spend (NULL when that is 0 or unknown).
    """
    tables = load(spark, folder, chains)
    windows = windows_for(tables, Span.minutes(minutes), as_of)
    pairs = side_by_side(windowed_activity(tables, windows))
    growth = percentage_growth(F.col("gas_spend"), F.col("gas_spend_previous"), F.col("gas_spend_previous"))
    repeated = (F.col("current_groups") > 1) | (F.col("previous_groups") > 1)
    single = (F.col("current_groups") == 1) & (F.col("previous_groups") == 1)
    kept = pairs.withColumn("gas_growth", growth).where(
        F.when(repeated, repeated_key_error("gas growth")).otherwise(single & F.col("gas_growth").isNotNull())
    )
    order = Window.partitionBy("chain").orderBy(F.col("gas_growth").desc(), F.col("contract").asc())
    return (
        kept.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "chain",
            "rank",
            "contract",
            "gas_spend",
            "gas_spend_previous",
            "gas_growth",
            "active_accounts",
            "active_accounts_previous",
        )
    )


def entries(history: DataFrame, first_hour) -> DataFrame:
    """Rows of an hourly trend history whose contract was not in the trend the hour before.

    ``first_hour`` (the start of the history's range) has no hour before it
    and is left out.
    """
    earlier = history.select((F.col("as_of") + F.expr("INTERVAL 1 HOUR")).alias("as_of"), "chain", "contract")
    fresh = history.join(earlier, ["as_of", "chain", "contract"], "left_anti")
    return fresh.where(F.col("as_of") > ts_lit(first_hour))


def trend_entry_alerts(
    spark: SparkSession,
    folder: str,
    minutes: int = DEFAULT_MINUTES,
    chains=CHAINS,
    start=None,
    end=None,
    target: str | None = None,
) -> DataFrame:
    """Contracts that entered the minute trend at a whole hour, absent from it the hour before."""
    start, end = hour_range(load(spark, folder, chains), start, end)
    history = trend_backfill_hourly(spark, folder, minutes, chains, start, end, target)
    return entries(history, start).select(
        "as_of", "chain", "contract", "rank", "active_accounts", "active_accounts_previous", "accounts_percentage_growth"
    )
