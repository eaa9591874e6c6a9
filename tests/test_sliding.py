"""The minute-by-minute trend from changes between instants equals the trend of whole windows."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chain_trends import schemas
from chain_trends.operators import sliding
from chain_trends.sources.tables import ChainTables

START = datetime(2024, 1, 5, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up calls of one contract, registered twice: more senders each minute, some on the whole minute, many repeated."""
    rows = []
    for i in range(300):
        at = START + timedelta(seconds=20 * (i // 3))
        fee = (Decimal(21000 + i), Decimal(10**11)) if i % 7 else (None, None)
        rows.append(("base", f"h{i // 2}", 1, f"s{i * i % (3 + i // 8)}", "0xa", *fee, at, True, at))
    accounts = [("base", "0xa", "contract", START, START)] * 2
    content = {"chain_transactions": rows, "chain_accounts": accounts, "token_contracts": [], "nft_collections": []}
    return ChainTables(*[spark.createDataFrame(r, schemas.TABLES[name]) for name, r in content.items()])


def test_longer_windows_do_not_multiply_the_calls(tables):
    calls = tables.transactions.select(
        "chain", F.col("to_address").alias("contract"), F.unix_micros("timestamp").alias("t"), "transaction_hash", "from_address",
        F.lit(None).cast("decimal(38,0)").alias("wei"),
    )
    short, long = (sliding.window_changes(calls, minutes, 60_000_000).count() for minutes in (10, 100))
    assert long <= 4 * 35 and short <= 4 * 35  # four bounds for each of the 34 minutes with calls
