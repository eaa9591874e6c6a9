"""Compare two windows of contract activity and rank the contracts that grew.

The two windows are read in one scan: each row in either window is tagged
``current`` or ``previous`` and both are aggregated together.  After the
activity threshold, one group-by per ``chain, contract`` folds the two
sides into columns and counts the groups of each side.  A single filter
then fails the job on a repeated key, drops contracts missing a side and
keeps positive account growth.  Keeping these in one expression matters:
as separate filters, the others could discard a repeated key before the
guard sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chain_trends.functions.growth import trend_growth
from chain_trends.functions.windows import TrendWindows
from chain_trends.operators.activity import contract_activity
from chain_trends.sources.tables import ChainTables

MIN_ACCOUNTS = 5
"""A window group needs more than this many distinct senders to be compared."""

MEASURES = ("txns", "active_accounts", "gas_spend")


def windowed_activity(tables: ChainTables, windows: TrendWindows) -> DataFrame:
    """``chain, contract, created_at, side`` groups of both windows, from one scan."""
    calls = windows.scan(tables.transactions).withColumn("side", windows.side())
    return contract_activity(tables, calls, keys=["side"])


def side_activity(tables: ChainTables, windows: TrendWindows, side: str) -> DataFrame:
    """Groups of one window only, its measures named as that side names them."""
    activity = contract_activity(tables, windows.scan(tables.transactions, side))
    if side == "previous":
        activity = activity.withColumnsRenamed({m: f"{m}_previous" for m in MEASURES})
    return activity


def _side(side: str, value: str) -> Column:
    return F.max(F.when(F.col("side") == side, F.col(value)))


def side_by_side(
    activity: DataFrame, min_accounts: int | None = MIN_ACCOUNTS, keys: tuple[str, ...] = ()
) -> DataFrame:
    """One row per ``chain, contract`` (and ``keys``) with the groups of each side counted and
    the measures of each side (meaningful when that side has exactly one group)."""
    kept = activity if min_accounts is None else activity.where(F.col("active_accounts") > min_accounts)
    is_current = F.col("side") == "current"
    return kept.groupBy("chain", "contract", *keys).agg(
        F.count(F.when(is_current, 1)).alias("current_groups"),
        F.count(F.when(~is_current, 1)).alias("previous_groups"),
        _side("current", "txns").alias("txns"),
        _side("current", "active_accounts").alias("active_accounts"),
        _side("current", "gas_spend").alias("gas_spend"),
        _side("current", "created_at").alias("created_at_x"),
        _side("previous", "txns").alias("txns_previous"),
        _side("previous", "active_accounts").alias("active_accounts_previous"),
        _side("previous", "gas_spend").alias("gas_spend_previous"),
        _side("previous", "created_at").alias("created_at_y"),
    )


def repeated_key_error(label: str = "trend") -> Column:
    return F.raise_error(
        F.concat(
            F.lit(f"{label}: contract "),
            F.col("contract"),
            F.lit(" on "),
            F.col("chain"),
            F.lit(" has more than one group in a window after the thresholds"),
        )
    )


def once_in_both(also: Column, fail_on_repeats: bool = True) -> Column:
    """Whether a contract has one group in each window and meets ``also``; a repeated key fails the job first."""
    keep = (F.col("current_groups") == 1) & (F.col("previous_groups") == 1) & also
    if not fail_on_repeats:
        return keep
    return F.when((F.col("current_groups") > 1) | (F.col("previous_groups") > 1), repeated_key_error()).otherwise(keep)


def growing(pairs: DataFrame, denominator: str = "txns_previous", fail_on_repeats: bool = True) -> DataFrame:
    """Add growth, keep contracts present once in both windows with positive account growth."""
    return pairs.withColumns(trend_growth(denominator)).where(once_in_both(F.col("accounts_percentage_growth") > 0, fail_on_repeats))


def ranked(df: DataFrame, partition: tuple[str, ...] = ("chain",)) -> DataFrame:
    """Number rows per ``partition`` from 1 by account growth descending, ties by contract."""
    order = Window.partitionBy(*partition).orderBy(
        F.col("accounts_percentage_growth").desc(), F.col("contract").asc()
    )
    return df.withColumn("rank", F.row_number().over(order))


TREND_COLUMNS = (
    "chain",
    "contract",
    "txns",
    "active_accounts",
    "gas_spend",
    "created_at_x",
    "txns_previous",
    "active_accounts_previous",
    "gas_spend_previous",
    "created_at_y",
    "accounts_percentage_growth",
    "txns_percentage_growth",
    "gas_spend_percentage_growth",
    "rank",
)


def trend_from_activity(
    activity: DataFrame,
    denominator: str = "txns_previous",
    min_accounts: int = MIN_ACCOUNTS,
) -> DataFrame:
    """The ranked trend from tagged window groups."""
    pairs = side_by_side(activity, min_accounts)
    return ranked(growing(pairs, denominator)).select(*TREND_COLUMNS)


def trend(tables: ChainTables, windows: TrendWindows, denominator: str = "txns_previous") -> DataFrame:
    """The ranked trend of ``tables`` for two windows ending at ``windows.as_of``."""
    return trend_from_activity(windowed_activity(tables, windows), denominator)
