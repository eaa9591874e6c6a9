"""The refresh over cleaned tables: against SQL, its written tables, and what must not change the answer."""

import json

import pytest
from pyspark.sql import functions as F

from chain_trends.plans import refresh, refresh_sql
from chain_trends.session import new_work_dir
from chain_trends.sources.tables import read_table
from tests.conftest import assert_matches_sql, rows_of


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_matches_sql(refresh.clean_trend_refresh(spark, folder), folder, refresh_sql.CLEAN_TREND_REFRESH_SQL, nonempty=name != "odd")


def test_rejects_other_windows_before_reading(spark):
    for minutes in (0, 120, 1.5, "60", True):
        with pytest.raises(ValueError):
            refresh.clean_trend_refresh(spark, "/nonexistent", minutes=minutes)


def test_repeats_padding_and_letter_case_change_nothing(spark, sf):
    output, changed = new_work_dir(spark, "test-refresh"), new_work_dir(spark, "test-refresh-input")
    want = refresh.clean_trend_refresh(spark, sf, chains=["ethereum", "base"], output=output)
    records = [json.loads(r.value) for r in spark.read.text(f"{output}/trend").collect()]
    assert len(records) == want.count() > 0 and list(records[0]) == want.columns
    table = spark.read.parquet(f"{output}/transactions")
    assert table.count() == table.select("chain", "transaction_hash").distinct().count() and "day" in table.columns
    assert {r.problem for r in spark.read.parquet(f"{output}/quarantine").select("problem").distinct().collect()} <= {
        "chain", "hash", "sender", "recipient", "gas", "ingested"
    }

    shout = lambda column: F.concat(F.lit("0x"), F.upper(F.substring(column, 3, 99)))
    edits = {
        "chain_transactions": {"to_address": shout("to_address")},
        "chain_accounts": {"address": F.concat(F.lit(" "), shout("address"), F.lit("\t"))},
        "token_contracts": {"contract_address": F.concat(shout("contract_address"), F.lit(" "))},
        "nft_collections": {},
    }
    for name, columns in edits.items():
        rows = read_table(spark, sf, name)
        rows.unionByName(rows.withColumns(columns)).write.parquet(f"{changed}/{name}.parquet")
    assert sorted(rows_of(refresh.clean_trend_refresh(spark, changed, chains=["ethereum", "base"]))) == sorted(rows_of(want))
