"""Current rows out of repeated deliveries: transactions and registry rows.

The winner of a key is chosen with ``max_by`` over an ordering struct, which
combines partially on the map side, so few deliveries of a key are shuffled.
The partial state of a set of rows has the same shape as the final
row, and merging states gives the same result as merging all rows at once,
which is what makes batch-wise upserts order-independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chain_trends import schemas
from chain_trends.functions.text import strip_space

TX_COLUMNS = [f.name for f in schemas.TRANSACTIONS.fields]
ACCOUNT_COLUMNS = [f.name for f in schemas.ACCOUNTS.fields]


def status_rank(confirmed: Column) -> Column:
    """Later-status preference: true beats false, which beats NULL."""
    return F.when(confirmed, 2).when(~confirmed, 1).otherwise(0)


TIE_BREAK = ("block_number", "from_address", "to_address", "gas_used", "gas_price", "timestamp")
"""Fully tied deliveries are settled by their remaining columns, greatest first, so the
winner never depends on the order in which rows or batches arrive."""


def delivery_order(tie_break: Sequence[str] = TIE_BREAK) -> Column:
    """Greatest ``ingested_at`` wins; then the status rank; then a known ``gas_used``; then ``tie_break``."""
    return F.struct(
        F.col("ingested_at"),
        status_rank(F.col("__confirmed")),
        F.col("gas_used").isNotNull(),
        *[F.col(c) for c in tie_break],
    )


def latest_transactions(rows: DataFrame, tie_break: Sequence[str] = TIE_BREAK) -> DataFrame:
    """One row per ``chain, transaction_hash``: the winning delivery and the number of deliveries.

    ``rows`` may be raw deliveries (no ``deliveries`` column) or earlier
    results of this function, which are merged by adding their counts.
    """
    count = F.col("deliveries") if "deliveries" in rows.columns else F.lit(1).cast("bigint")
    winner = F.max_by(F.struct(*[F.col(c) for c in TX_COLUMNS]), delivery_order(tie_break))
    merged = rows.groupBy("chain", "transaction_hash").agg(winner.alias("w"), F.sum(count).alias("deliveries"))
    return merged.select(*[F.col("w")[c].alias(c) for c in TX_COLUMNS], "deliveries")


def registry_order() -> list[Column]:
    """Latest indexing first; then a known creation time, the latest one."""
    return [F.col("indexed_at"), F.col("created_timestamp").isNotNull(), F.col("created_timestamp")]


def account_state(rows: DataFrame) -> DataFrame:
    """One row per ``chain, address`` with the latest registry row and every creation time seen.

    ``created_values`` keeps NULL as one value; merging states unions them.
    """
    values = (
        F.col("created_values")
        if "created_values" in rows.columns
        else F.array(F.col("created_timestamp"))
    )
    winner = F.max_by(F.struct(*[F.col(c) for c in ACCOUNT_COLUMNS]), F.struct(*registry_order(), F.col("type")))
    merged = rows.groupBy("chain", "address").agg(
        winner.alias("w"), F.array_distinct(F.flatten(F.collect_list(values))).alias("created_values")
    )
    return merged.select(*[F.col("w")[c].alias(c) for c in ACCOUNT_COLUMNS], "created_values")


def latest_accounts(state: DataFrame) -> DataFrame:
    """The registry view of :func:`account_state`: stored and normalized type, number of creation times."""
    return state.select(
        "chain",
        "address",
        "type",
        F.lower(strip_space(F.col("type"))).alias("type_normalized"),
        "created_timestamp",
        "indexed_at",
        F.size("created_values").cast("bigint").alias("versions"),
    )
