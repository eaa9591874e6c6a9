"""The whole refresh: from raw deliveries to a published trend over cleaned tables.

Every step writes its table under one output folder, and the next step
reads it back, so a lost executor costs at most one step:

- ``quarantine``: transaction rows that break a format rule, with the rule;
- ``transactions``: one row per chain and hash, by UTC day, addresses in lower case;
- ``registry``: one row per chain and address, with a normalized type;
- ``excluded``: every listed token or collection address, once per chain;
- ``trend``: the answer as JSON records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends import CHAINS
from chain_trends.functions.addresses import canonical
from chain_trends.functions.buckets import utc_day
from chain_trends.functions.text import strip_space
from chain_trends.functions.windows import Span
from chain_trends.operators.latest import latest_transactions, registry_order
from chain_trends.operators.trend import trend
from chain_trends.plans.common import DEFAULT_MINUTES, chain_list, windows_for
from chain_trends.plans.feed import validate
from chain_trends.plans.registry import exclusion_lists_clean
from chain_trends.session import new_work_dir
from chain_trends.sources.records import write_records
from chain_trends.sources.tables import ChainTables, read_table

REPAIRED = "case"
"""The one broken rule that a refresh repairs, by writing addresses in lower case."""

TIE_BREAK = ("to_address", "from_address", "timestamp", "gas_price", "gas_used")


def usable_transactions(checked: DataFrame) -> DataFrame:
    """One row per transaction of validated deliveries, with addresses in lower case."""
    usable = checked.where(F.col("problem").isNull() | (F.col("problem") == REPAIRED)).drop("problem")
    lower = {name: F.lower(name) for name in ("from_address", "to_address")}
    return latest_transactions(usable.withColumns(lower), TIE_BREAK)


def clean_registry(accounts: DataFrame) -> DataFrame:
    """One row per chain and normalized address: the latest indexing, of equals a contract."""
    kind = F.lower(strip_space(F.col("type")))
    rows = accounts.withColumn("address", canonical(F.col("address"))).withColumn("type", kind)
    order = F.struct(*registry_order(), F.coalesce(F.col("type") == "contract", F.lit(False)), F.col("type"))
    winner = F.max_by(F.struct("type", "created_timestamp", "indexed_at"), order)
    return rows.groupBy("chain", "address").agg(winner.alias("w")).select("chain", "address", "w.*")


def clean_tables(spark: SparkSession, folder: str, output: str, chains) -> ChainTables:
    """The cleaned tables, written under ``output`` and read back."""

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{output}/{name}")
        return spark.read.schema(table.schema).parquet(f"{output}/{name}")

    chosen = F.col("chain").isin(chain_list(chains))
    checked = validate(read_table(spark, folder, "chain_transactions"))
    checked.where(F.col("problem") != REPAIRED).write.parquet(f"{output}/quarantine")
    # Files by day let the windows skip all other days; Spark evens out how much each task writes.
    merged = usable_transactions(checked.where(chosen)).withColumn("day", utc_day("timestamp")).hint("rebalance", "day")
    merged.write.partitionBy("day").parquet(f"{output}/transactions")
    excluded = exclusion_lists_clean(spark, folder).where(chosen).select("chain", F.col("address").alias("contract_address")).distinct()
    listed = stored(excluded, "excluded")
    return ChainTables(
        transactions=spark.read.schema(merged.schema).parquet(f"{output}/transactions"),
        accounts=stored(clean_registry(read_table(spark, folder, "chain_accounts").where(chosen)), "registry"),
        tokens=listed,
        collections=listed.limit(0),
    )


def clean_trend_refresh(
    spark: SparkSession, folder: str, chains=CHAINS, as_of=None, minutes: int = DEFAULT_MINUTES, output: str | None = None
) -> DataFrame:
    """The minute trend over cleaned tables, published as JSON records under ``output``.

    Exact re-deliveries, repeated registry or list rows, padded addresses and
    the letter case of an address change nothing, each transaction's fee
    counts once, and no contract can stand in a window twice.  ``as_of`` is
    by default the latest block time of the cleaned transactions.
    """
    span, output = Span.minutes(minutes), output or new_work_dir(spark, "trend_refresh")
    tables = clean_tables(spark, folder, output, chains)
    found = trend(tables, windows_for(tables, span, as_of)).withColumnRenamed("created_at_x", "created_at").drop("created_at_y")
    columns = ["chain", "contract", "created_at", *[c for c in found.columns if c not in ("chain", "contract", "created_at")]]
    answer = found.select(*columns).checkpoint()
    write_records(answer, f"{output}/trend")
    return answer
