"""Which transaction rows count toward a contract's activity.

A row counts when it is confirmed, goes to an address registered on its
chain with type exactly ``'contract'``, and that address is on neither the
chain's token list nor its NFT-collection list.  Addresses compare exactly
as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chain_trends.functions.fees import fee
from chain_trends.sources.tables import ChainTables


def confirmed(transactions: DataFrame) -> DataFrame:
    """Confirmed rows only; ``__confirmed`` false and NULL both drop."""
    return transactions.where(F.col("__confirmed"))


def contract_registrations(accounts: DataFrame) -> DataFrame:
    """``chain, contract, created_at`` for every account row of type exactly ``'contract'``.

    Repeated rows are kept: each one repeats the calls it matches.
    """
    return accounts.where(F.col("type") == "contract").select(
        "chain", F.col("address").alias("contract"), F.col("created_timestamp").alias("created_at")
    )


def excluded_contracts(tables: ChainTables) -> DataFrame:
    """``chain, contract`` of every listed token or NFT collection (NULL addresses never match)."""
    tokens = tables.tokens.select("chain", F.col("contract_address").alias("contract"))
    collections = tables.collections.select("chain", F.col("contract_address").alias("contract"))
    return tokens.unionByName(collections).where(F.col("contract").isNotNull())


def drop_excluded(df: DataFrame, tables: ChainTables) -> DataFrame:
    """Remove rows whose ``chain, contract`` is listed.  An anti join, not ``NOT IN``,
    so a NULL on the lists cannot empty the result."""
    return df.join(excluded_contracts(tables), ["chain", "contract"], "left_anti")


def eligible_calls(tables: ChainTables) -> DataFrame:
    """One row per confirmed call and matching contract registration, lists applied."""
    calls = confirmed(tables.transactions).select(
        "chain",
        "transaction_hash",
        "from_address",
        F.col("to_address").alias("contract"),
        "gas_used",
        "gas_price",
        "timestamp",
    )
    joined = calls.join(contract_registrations(tables.accounts), ["chain", "contract"], "inner")
    return drop_excluded(joined, tables).select(
        "chain",
        "transaction_hash",
        "from_address",
        "contract",
        "gas_used",
        "gas_price",
        fee().alias("fee"),
        "timestamp",
        "created_at",
    )
