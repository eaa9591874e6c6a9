"""Per-contract activity measures: distinct transactions, distinct senders, gas.

Transactions are aggregated per recipient *before* they meet the account
registry.  Joining raw rows with the registry would shuffle every
transaction through a join keyed by a heavily skewed recipient; joining the
per-recipient summaries instead moves one row per recipient.  The result is
the same as aggregating the joined rows: a registration repeated k times
leaves the distinct counts alone and multiplies the gas by k, which the
final sum over registrations reproduces exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chain_trends.functions.fees import coin_to_double, fee
from chain_trends.operators.eligibility import confirmed, contract_registrations, drop_excluded
from chain_trends.sources.tables import ChainTables


def distinct_count(column: str, sketch_bits: int | None = None) -> F.Column:
    """Exact distinct count, or the estimate of a sketch with up to 2^``sketch_bits`` registers.

    A sketch lists the values of a small group one by one, so it is small
    there and practically exact; only large groups fill the registers.
    """
    if sketch_bits is None:
        return F.count_distinct(column)
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits))


def recipient_summary(calls: DataFrame, keys: Sequence[str] = (), sketch_bits: int | None = None) -> DataFrame:
    """Per ``chain, contract`` (the recipient) and ``keys``: distinct hashes, senders, exact fee sum.

    ``calls`` must carry ``chain, to_address, transaction_hash, from_address,
    gas_used, gas_price`` and the key columns.  With ``sketch_bits`` the distinct
    counts are estimated, which needs no shuffle of distinct values.
    """
    return (
        calls.where(F.col("to_address").isNotNull())
        .withColumn("fee", fee())
        .groupBy("chain", F.col("to_address").alias("contract"), *keys)
        .agg(
            distinct_count("transaction_hash", sketch_bits).alias("txns"),
            distinct_count("from_address", sketch_bits).alias("active_accounts"),
            F.sum("fee").alias("fee_total"),
        )
    )


def contract_activity(
    tables: ChainTables,
    calls: DataFrame,
    keys: Sequence[str] = (),
    by_creation: bool = True,
    sketch_bits: int | None = None,
) -> DataFrame:
    """Activity of eligible contracts over the confirmed rows of ``calls``.

    One row per ``chain, contract`` (plus ``created_at`` when ``by_creation``)
    and ``keys``, with ``txns``, ``active_accounts`` and ``gas_spend`` (the
    exact fee sum over every eligible row, repeats included, as double; NULL
    when no row has a fee).  ``sketch_bits`` switches the distinct counts to estimates.
    """
    summary = recipient_summary(confirmed(calls), keys, sketch_bits)
    registered = summary.join(contract_registrations(tables.accounts), ["chain", "contract"], "inner")
    eligible = drop_excluded(registered, tables)
    group = ["chain", "contract", *(["created_at"] if by_creation else []), *keys]
    return eligible.groupBy(*group).agg(
        F.max("txns").alias("txns"),
        F.max("active_accounts").alias("active_accounts"),
        coin_to_double(F.sum("fee_total")).alias("gas_spend"),
    )
