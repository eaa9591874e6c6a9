"""Scans of the input tables, always with a declared schema.

A folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TRANSACTIONS).parquet(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ACCOUNTS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TOKENS).parquet(path)


def read_collections(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.COLLECTIONS).parquet(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RESPONSES).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REQUESTS).parquet(path)


def for_chains(df: DataFrame, chains: Iterable[str] | None) -> DataFrame:
    """Keep the rows of the given chains; ``None`` keeps every chain."""
    if chains is None:
        return df
    return df.where(F.col("chain").isin(list(chains)))


@dataclass(frozen=True)
class ChainTables:
    """The four chain tables a trend reads."""

    transactions: DataFrame
    accounts: DataFrame
    tokens: DataFrame
    collections: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ChainTables":
        return cls(
            transactions=read_transactions(spark, table_path(folder, "chain_transactions")),
            accounts=read_accounts(spark, table_path(folder, "chain_accounts")),
            tokens=read_tokens(spark, table_path(folder, "token_contracts")),
            collections=read_collections(spark, table_path(folder, "nft_collections")),
        )

    def for_chains(self, chains: Iterable[str] | None) -> "ChainTables":
        chains = None if chains is None else list(chains)
        return ChainTables(
            transactions=for_chains(self.transactions, chains),
            accounts=for_chains(self.accounts, chains),
            tokens=for_chains(self.tokens, chains),
            collections=for_chains(self.collections, chains),
        )
