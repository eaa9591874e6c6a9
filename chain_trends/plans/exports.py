"""Delivering trend results: JSON records as the service answers, and 23-hour snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends.functions.windows import latest_block_time, to_utc
from chain_trends.plans.common import DEFAULT_MINUTES, load
from chain_trends.plans.trending import trend_parameters, trend_result
from chain_trends.session import new_work_dir, shared_root
from chain_trends.sources import snapshots
from chain_trends.sources.records import write_records


def _as_of(spark: SparkSession, folder: str, params: dict, as_of):
    if as_of is not None:
        return to_utc(as_of)
    return latest_block_time(load(spark, folder, params["chains"]).transactions)


def trend_records_export(
    spark: SparkSession,
    folder: str,
    query: str = "trending_ethereum",
    output: str | None = None,
    chains=None,
    minutes: int = DEFAULT_MINUTES,
    as_of=None,
) -> DataFrame:
    """Write a trend result as JSON lines, one object per row with every column, nulls kept.

    Rows are written in ``chain, rank`` order.  The answer lists each
    written line with its chain and contract, read back from ``output``.
    """
    params = trend_parameters(query, chains, minutes)
    output = output or new_work_dir(spark, "trend_records")
    result = trend_result(spark, folder, params, as_of).orderBy("chain", "rank")
    write_records(result, output)
    lines = spark.read.text(output)
    return lines.select(
        F.get_json_object("value", "$.chain").alias("chain"),
        F.get_json_object("value", "$.contract").alias("contract"),
        F.col("value").alias("record"),
    )


def trend_snapshot(
    spark: SparkSession,
    folder: str,
    query: str = "trending_contracts",
    as_of=None,
    store: str | None = None,
    chains=None,
    minutes: int = DEFAULT_MINUTES,
    lifetime_seconds: int = snapshots.LIFETIME_SECONDS,
) -> DataFrame:
    """Serve a trend from a snapshot under 23 hours old for the same parameters, else compute and store it.

    The key covers the query, its parameters and the input folder.  The
    default store is ``trend_snapshots`` under the session's shared folder.
    """
    params = trend_parameters(query, chains, minutes)
    fixed = _as_of(spark, folder, params, as_of)
    store = store or f"{shared_root(spark)}/trend_snapshots"
    key = {**params, "folder": folder}
    return snapshots.serve(spark, store, key, fixed, lambda: trend_result(spark, folder, params, fixed), lifetime_seconds)
