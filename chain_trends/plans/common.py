"""Parameter handling shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from chain_trends import CHAINS
from chain_trends.functions.windows import Span, TrendWindows, latest_block_time, period
from chain_trends.sources.tables import ChainTables

DEFAULT_MINUTES = 60


def as_span(window, limit: int | None = None) -> Span:
    """An int is minutes, a text one of the report periods, or a :class:`Span`."""
    if isinstance(window, Span):
        return window
    if isinstance(window, str):
        return period(window)
    return Span.minutes(window, limit)


def chain_list(chains: Iterable[str] | str | None) -> list[str]:
    if chains is None:
        return list(CHAINS)
    if isinstance(chains, str):
        return [chains]
    return list(chains)


def load(spark: SparkSession, folder: str, chains) -> ChainTables:
    return ChainTables.load(spark, folder).for_chains(chain_list(chains))


def windows_for(tables: ChainTables, span: Span, as_of=None) -> TrendWindows:
    """Windows ending at ``as_of``, by default the latest block time of the chosen chains."""
    return TrendWindows.ending(latest_block_time(tables.transactions) if as_of is None else as_of, span)
