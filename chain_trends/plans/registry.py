"""Jobs over the address registry and the exclusion lists, and address hygiene checks.

The trend matches addresses exactly as stored and takes only the type
value ``'contract'``.  These jobs show what that exact matching misses and
build clean, normalized views of the registry and lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chain_trends import schemas
from chain_trends.functions.addresses import canonical
from chain_trends.functions.fees import coin_to_double, fee
from chain_trends.functions.text import nfc, strip_space
from chain_trends.operators.eligibility import confirmed
from chain_trends.operators.latest import account_state, latest_accounts
from chain_trends.session import new_work_dir
from chain_trends.sources.merged import input_batch_id, read_merged, store_merged, write_batch
from chain_trends.sources.tables import read_table

ACCOUNT_STATE_SCHEMA = schemas.with_fields(schemas.ACCOUNTS, created_values=T.ArrayType(T.TimestampType()))


def upsert_accounts(rows: DataFrame, target: str, batch_id: str) -> None:
    """Merge a batch of registry rows into the registry table at ``target`` (idempotent per batch)."""
    write_batch(account_state(rows), target, batch_id)


def read_registry(spark: SparkSession, target: str) -> DataFrame:
    return latest_accounts(read_merged(spark, target, account_state, ACCOUNT_STATE_SCHEMA))


def accounts_latest(spark: SparkSession, folder: str, target: str | None = None, batch_id: str | None = None) -> DataFrame:
    """One registry row per chain and address from the latest indexing, with a normalized type
    and the number of distinct creation times seen (NULL counted as one).

    The registry is upserted into ``target`` as one batch, by default named
    after ``folder``, and the merged table is stored there.
    """
    target = target or new_work_dir(spark, "accounts_latest")
    upsert_accounts(read_table(spark, folder, "chain_accounts"), target, batch_id or input_batch_id(folder))
    stored = store_merged(spark, target, account_state, ACCOUNT_STATE_SCHEMA)
    return latest_accounts(spark.read.schema(ACCOUNT_STATE_SCHEMA).parquet(stored))


def accounts_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw type values per chain, and whether the trend counts each as a contract."""
    accounts = read_table(spark, folder, "chain_accounts")
    counts = accounts.groupBy("chain", "type").agg(
        F.count("*").alias("rows"), F.count_distinct("address").alias("addresses")
    )
    return counts.select(
        "chain",
        "type",
        "rows",
        "addresses",
        F.lower(strip_space(F.col("type"))).alias("normalized"),
        F.coalesce(F.col("type") == "contract", F.lit(False)).alias("counts_as_contract"),
    )


def accounts_duplicate_creation(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses registered with more than one creation time (NULL counted as a value)."""
    accounts = read_table(spark, folder, "chain_accounts")
    created = F.col("created_timestamp")
    return (
        accounts.groupBy("chain", "address")
        .agg(
            F.count("*").alias("rows"),
            (F.count_distinct(created) + F.max(created.isNull().cast("int"))).alias("values"),
            F.sort_array(F.collect_set(created)).alias("created_times"),
            F.max(created.isNull()).alias("has_null"),
            F.sort_array(F.collect_set("type")).alias("types"),
        )
        .where(F.col("values") >= 2)
        .select("chain", "address", "rows", "created_times", "has_null", "types")
    )


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    tokens = read_table(spark, folder, "token_contracts").select("chain", "contract_address", F.lit("token").alias("list"))
    collections = read_table(spark, folder, "nft_collections").select(
        "chain", "contract_address", F.lit("collection").alias("list")
    )
    return tokens.unionByName(collections).where(F.col("contract_address").isNotNull())


def exclusion_lists_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One row per chain, normalized address and list (token or collection), repeats collapsed."""
    return (
        _lists(spark, folder)
        .groupBy("chain", canonical(F.col("contract_address")).alias("address"), "list")
        .agg(F.count("*").alias("listed_rows"))
    )


def exclusion_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses listed, exactly as stored, both as a token and as an NFT collection on one chain."""
    rows = _lists(spark, folder)
    counts = rows.groupBy("chain", "contract_address").agg(
        F.count(F.when(F.col("list") == "token", 1)).alias("token_rows"),
        F.count(F.when(F.col("list") == "collection", 1)).alias("collection_rows"),
    )
    return counts.where((F.col("token_rows") > 0) & (F.col("collection_rows") > 0))


def _mode() -> F.Column:
    """Over value counts ``v, n``: the most frequent value, ties to the least (byte order for text)."""
    return F.min_by(F.col("v"), F.struct(-F.col("n"), F.col("v")))


def token_metadata_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One tidy row per listed token: the most common trimmed NFC symbol, name and decimals.

    Each attribute's mode is found by counting values per token first, so no
    group ever holds more than one row per distinct value.
    """
    tokens = read_table(spark, folder, "token_contracts").where(F.col("contract_address").isNotNull())
    keyed = tokens.withColumn("address", canonical(F.col("contract_address")))
    keys = ["chain", "address"]

    def mode_of(column: F.Column, name: str) -> DataFrame:
        counted = keyed.select(*keys, column.alias("v")).where(F.col("v").isNotNull()).groupBy(*keys, "v").agg(
            F.count("*").alias("n")
        )
        return counted.groupBy(*keys).agg(_mode().alias(name))

    variants = keyed.groupBy(*keys).agg(
        F.count_distinct(F.struct("symbol", "name", "decimals")).alias("variants")
    )
    return (
        variants.join(mode_of(nfc(strip_space(F.col("symbol"))), "symbol"), keys, "left")
        .join(mode_of(nfc(strip_space(F.col("name"))), "name"), keys, "left")
        .join(mode_of(F.col("decimals"), "decimals"), keys, "left")
        .select("chain", "address", "symbol", "name", "decimals", "variants")
    )


ADDRESS_SOURCES = (
    ("chain_transactions", "from_address"),
    ("chain_transactions", "to_address"),
    ("chain_accounts", "address"),
    ("token_contracts", "contract_address"),
    ("nft_collections", "contract_address"),
)


def address_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored addresses that differ from their trimmed lower-case form, per chain and source column.

    Each table is scanned once; the few variant spellings are filtered out
    before anything is aggregated.
    """
    spellings = None
    for table in sorted({t for t, _ in ADDRESS_SOURCES}):
        columns = [c for t, c in ADDRESS_SOURCES if t == table]
        rows = read_table(spark, folder, table).select(
            "chain",
            F.explode(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("source"), F.col(c).alias("spelling")) for c in columns])).alias("s"),
        )
        rows = rows.select("chain", "s.source", "s.spelling")
        spellings = rows if spellings is None else spellings.unionByName(rows)
    variants = (
        spellings.where(F.col("spelling").isNotNull() & (F.col("spelling") != canonical(F.col("spelling"))))
        .groupBy("chain", "source", "spelling")
        .agg(F.count("*").alias("rows"))
        .withColumn("canonical", canonical(F.col("spelling")))
    )
    known = read_table(spark, folder, "chain_accounts").select(
        "chain", F.col("address").alias("canonical"), F.lit(True).alias("canonical_known")
    ).distinct()
    return variants.join(known, ["chain", "canonical"], "left").select(
        "chain", "source", "spelling", "canonical", "rows", F.coalesce("canonical_known", F.lit(False)).alias("canonical_known")
    )


def unknown_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients of confirmed transactions with no registry row on their chain.

    Rows are summarized per recipient first; only the summaries meet the registry.
    """
    tx = confirmed(read_table(spark, folder, "chain_transactions")).where(F.col("to_address").isNotNull())
    summary = tx.groupBy("chain", F.col("to_address").alias("address")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("transaction_hash").alias("transactions"),
        F.count_distinct("from_address").alias("senders"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    registered = read_table(spark, folder, "chain_accounts").select("chain", "address")
    return summary.join(registered, ["chain", "address"], "left_anti")


def contract_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered contract: first and last confirmed call against its recorded creation time.

    Calls are reduced to one row per contract and block time before they
    meet the registry, which bounds the join input by the time span rather
    than by the number of calls.
    """
    tx = confirmed(read_table(spark, folder, "chain_transactions")).where(F.col("to_address").isNotNull())
    contracts = (
        read_table(spark, folder, "chain_accounts")
        .where(F.col("type") == "contract")
        .groupBy("chain", F.col("address").alias("contract"))
        .agg(F.min("created_timestamp").alias("created_at"))
    )
    per_time = tx.groupBy("chain", F.col("to_address").alias("contract"), "timestamp").agg(F.count("*").alias("calls"))
    hashes = tx.groupBy("chain", F.col("to_address").alias("contract")).agg(
        F.count_distinct("transaction_hash").alias("transactions")
    )
    timed = per_time.join(contracts, ["chain", "contract"], "inner").groupBy("chain", "contract", "created_at").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.coalesce(F.sum(F.when(F.col("timestamp") < F.col("created_at"), F.col("calls"))), F.lit(0)).alias(
            "calls_before_created"
        ),
    )
    return timed.join(hashes, ["chain", "contract"], "inner").select(
        "chain", "contract", "created_at", "first_seen", "last_seen", "transactions", "calls_before_created"
    )


def multi_chain_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses registered as contracts on two or more chains, with their combined confirmed activity."""
    registered = (
        read_table(spark, folder, "chain_accounts")
        .where(F.col("type") == "contract")
        .select("chain", "address")
        .distinct()
    )
    multi = registered.groupBy("address").agg(
        F.sort_array(F.collect_set("chain")).alias("chains"), F.count("*").cast("int").alias("n_chains")
    ).where(F.col("n_chains") >= 2)
    tx = confirmed(read_table(spark, folder, "chain_transactions")).where(F.col("to_address").isNotNull())
    per_chain = tx.groupBy("chain", F.col("to_address").alias("address")).agg(
        F.count_distinct("transaction_hash").alias("transactions")
    )
    activity = per_chain.join(registered.join(multi.select("address"), "address", "left_semi"), ["chain", "address"], "inner")
    totals = activity.groupBy("address").agg(F.sum("transactions").alias("transactions"))
    return multi.join(totals, "address", "left").select(
        "address", "chains", "n_chains", F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions")
    )


def sender_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender and chain: how much and how widely it transacts, to spot bots.

    Gas counts each of its transactions once, at the largest fee among that
    transaction's confirmed rows.
    """
    tx = confirmed(read_table(spark, folder, "chain_transactions"))
    keys = ["chain", F.col("from_address").alias("sender")]
    profile = tx.groupBy(*keys).agg(
        F.count_distinct("transaction_hash").alias("transactions"),
        F.count_distinct("to_address").alias("recipients"),
        F.count_distinct(F.date_trunc("minute", "timestamp")).alias("active_minutes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    per_hash = tx.groupBy(*keys, "transaction_hash").agg(F.max(fee()).alias("fee"))
    gas = per_hash.groupBy("chain", "sender").agg(coin_to_double(F.sum("fee")).alias("gas_spend"))
    return profile.join(gas, ["chain", "sender"], "left")
