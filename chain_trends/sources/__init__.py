"""Readers of the input tables and writers of results (JSON records, snapshots)."""

from chain_trends.sources.tables import (
    ChainTables,
    read_accounts,
    read_collections,
    read_requests,
    read_responses,
    read_table,
    read_tokens,
    read_transactions,
)

__all__ = [
    "ChainTables",
    "read_accounts",
    "read_collections",
    "read_requests",
    "read_responses",
    "read_table",
    "read_tokens",
    "read_transactions",
]
