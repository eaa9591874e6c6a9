"""Declared schemas of every input table.

Reading with a declared schema fails fast when a file's columns or types
drift, instead of silently inferring something else.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("gas_used", T.DecimalType(12, 0)),
        T.StructField("gas_price", T.DecimalType(24, 0)),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("__confirmed", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("indexed_at", T.TimestampType()),
    ]
)

TOKENS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
    ]
)

COLLECTIONS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("standard", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("chain", T.StringType()),
        T.StructField("window_minutes", T.IntegerType()),
        T.StructField("side", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("query_string", T.StringType()),
        T.StructField("client_id", T.StringType()),
    ]
)

TABLES = {
    "chain_transactions": TRANSACTIONS,
    "chain_accounts": ACCOUNTS,
    "token_contracts": TOKENS,
    "nft_collections": COLLECTIONS,
    "api_responses": RESPONSES,
    "api_requests": REQUESTS,
}

TREND = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("txns", T.LongType()),
        T.StructField("active_accounts", T.LongType()),
        T.StructField("gas_spend", T.DoubleType()),
        T.StructField("created_at_x", T.TimestampType()),
        T.StructField("txns_previous", T.LongType()),
        T.StructField("active_accounts_previous", T.LongType()),
        T.StructField("gas_spend_previous", T.DoubleType()),
        T.StructField("created_at_y", T.TimestampType()),
        T.StructField("accounts_percentage_growth", T.DoubleType()),
        T.StructField("txns_percentage_growth", T.DoubleType()),
        T.StructField("gas_spend_percentage_growth", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
"""Output of every trend query, in column order."""


def with_fields(schema: T.StructType, **fields: T.DataType) -> T.StructType:
    """A copy of ``schema`` with extra nullable fields, e.g. ``with_fields(s, n=T.LongType())``."""
    return T.StructType(list(schema.fields) + [T.StructField(k, v) for k, v in fields.items()])
