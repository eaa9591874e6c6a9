"""A hand-built chain, with expected trend rows worked out by hand, and variants of it.

All rows are made up for the test: chain ethereum, as_of 2024-01-01 12:00, a
60-minute window.  Current rows are at 11:30 and previous rows at 10:30; every
row is confirmed with its own hash and a fee of 0.002 (100,000 gas at 20 gwei).
"""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from chain_trends import schemas
from chain_trends.functions.windows import Span, TrendWindows
from chain_trends.operators.trend import trend
from chain_trends.session import new_work_dir
from chain_trends.sources.records import write_records
from chain_trends.sources.tables import ChainTables
from tests.conftest import rows_of

AS_OF = datetime(2024, 1, 1, 12, 0)
CURRENT, PREVIOUS = datetime(2024, 1, 1, 11, 30), datetime(2024, 1, 1, 10, 30)
CREATED = datetime(2023, 1, 1)
GAS, PRICE = Decimal(100000), Decimal(20000000000)

# recipient: (registered type or None, current txns, current senders, previous txns, previous senders)
GROUPS = {
    "A": ("contract", 12, 9, 8, 6),
    "B": ("contract", 10, 10, 20, 6),
    "C": ("contract", 12, 12, 5, 5),
    "D": ("contract", 9, 6, 6, 6),
    "E": ("contract", 8, 8, 0, 0),
    "F": ("contract", 0, 0, 8, 8),
    "G": ("contract", 12, 9, 8, 6),
    "H": ("contract", 12, 9, 8, 6),
    "I": ("wallet", 12, 9, 8, 6),
    "J": (None, 12, 9, 8, 6),
}


def tx(chain, hash_, sender, to, ts, confirmed=True, gas=GAS, price=PRICE):
    return (chain, hash_, 1, sender, to, gas, price, ts, confirmed, datetime(2024, 1, 2))


def base_rows():
    rows = []
    for name, (_, ct, cs, pt, ps) in GROUPS.items():
        rows += [tx("ethereum", f"{name}c{i}", f"u{i % cs}", name, CURRENT) for i in range(ct)]
        rows += [tx("ethereum", f"{name}p{i}", f"u{i % ps}", name, PREVIOUS) for i in range(pt)]
    rows += [
        tx("ethereum", "x1", "n1", "A", datetime(2024, 1, 1, 11, 0)),
        tx("ethereum", "x2", "n2", "A", datetime(2024, 1, 1, 10, 0)),
        tx("ethereum", "x3", "n3", "A", datetime(2024, 1, 1, 12, 1)),
        tx("ethereum", "x4", "n4", "A", CURRENT, confirmed=False),
        tx("ethereum", "x5", "n5", "A", CURRENT, confirmed=None),
        tx("ethereum", "x6", "n6", None, CURRENT),
    ]
    return rows


def base_accounts():
    return [("ethereum", n, kind, CREATED, CREATED) for n, (kind, *_) in GROUPS.items() if kind]


def run(spark, rows, accounts, tokens=(("ethereum", "G"),), collections=(("ethereum", "H"),), denominator="txns_previous"):
    tables = ChainTables(
        spark.createDataFrame(rows, schemas.TRANSACTIONS),
        spark.createDataFrame(list(accounts), schemas.ACCOUNTS),
        spark.createDataFrame([(c, a, "T", "Token", 18) for c, a in tokens], schemas.TOKENS),
        spark.createDataFrame([(c, a, "Col", "erc721") for c, a in collections], schemas.COLLECTIONS),
    )
    return trend(tables, TrendWindows.ending(AS_OF, Span.minutes(60)), denominator)


def by_contract(df):
    return {r["contract"]: r for r in df.collect()}


def test_default_growth_and_order(spark):
    assert len(base_rows()) == 184
    got = run(spark, base_rows(), base_accounts())
    rows = sorted(got.collect(), key=lambda r: r["rank"])
    assert [r["contract"] for r in rows] == ["A", "B"]
    a, b = rows
    assert (a["txns"], a["active_accounts"], a["txns_previous"], a["active_accounts_previous"]) == (12, 9, 8, 6)
    assert a["gas_spend"] == pytest.approx(0.024) and a["gas_spend_previous"] == pytest.approx(0.016)
    assert a["accounts_percentage_growth"] == pytest.approx(37.5)
    assert a["txns_percentage_growth"] == pytest.approx(50)
    assert a["gas_spend_percentage_growth"] == pytest.approx(0.1)
    assert b["gas_spend"] == pytest.approx(0.02) and b["gas_spend_previous"] == pytest.approx(0.04)
    assert b["accounts_percentage_growth"] == pytest.approx(20)
    assert b["txns_percentage_growth"] == pytest.approx(-50)
    assert b["gas_spend_percentage_growth"] == pytest.approx(-0.1)
    assert a["created_at_x"] == CREATED and a["created_at_y"] == CREATED


def test_own_previous_reorders(spark):
    rows = sorted(run(spark, base_rows(), base_accounts(), denominator="own_previous").collect(), key=lambda r: r["rank"])
    assert [r["contract"] for r in rows] == ["B", "A"]
    b, a = rows
    assert b["accounts_percentage_growth"] == pytest.approx(66.666667)
    assert b["txns_percentage_growth"] == pytest.approx(-50) and b["gas_spend_percentage_growth"] == pytest.approx(-50)
    assert a["accounts_percentage_growth"] == pytest.approx(50)
    assert a["txns_percentage_growth"] == pytest.approx(50) and a["gas_spend_percentage_growth"] == pytest.approx(50)


def test_repeated_transaction_row(spark):
    rows = base_rows()
    rows.append(next(r for r in rows if r[1] == "Ac0"))
    a = by_contract(run(spark, rows, base_accounts()))["A"]
    assert a["txns"] == 12 and a["gas_spend"] == pytest.approx(0.026)


def test_repeated_account_row(spark):
    accounts = base_accounts() + [("ethereum", "A", "contract", CREATED, CREATED)]
    a = by_contract(run(spark, base_rows(), accounts))["A"]
    assert (a["txns"], a["active_accounts"]) == (12, 9)
    assert a["gas_spend"] == pytest.approx(0.048) and a["gas_spend_previous"] == pytest.approx(0.032)


def test_second_creation_time_fails_even_without_a_match(spark):
    accounts = base_accounts() + [("ethereum", "E", "contract", datetime(2023, 6, 1), CREATED)]
    with pytest.raises(Exception, match="more than one group"):
        run(spark, base_rows(), accounts).collect()


def test_lists_only_match_their_chain_and_ignore_nulls(spark):
    want = rows_of(run(spark, base_rows(), base_accounts()))
    tokens = (("ethereum", "G"), ("ethereum", None), ("polygon", "A"))
    assert sorted(rows_of(run(spark, base_rows(), base_accounts(), tokens=tokens))) == sorted(want)


def test_null_gas_keeps_the_row_and_the_keys(spark):
    rows = [r[:5] + (r[5], None) + r[7:] if r[4] == "A" and r[7] == CURRENT else r for r in base_rows()]
    got = run(spark, rows, base_accounts())
    a = by_contract(got)["A"]
    assert a["gas_spend"] is None and a["gas_spend_percentage_growth"] is None
    path = new_work_dir(spark, "golden-records")
    write_records(got, path)
    record = [json.loads(line[0]) for line in spark.read.text(path).collect() if '"A"' in line[0]][0]
    assert "gas_spend" in record and record["gas_spend"] is None and record["gas_spend_percentage_growth"] is None


def test_extreme_fee_does_not_overflow(spark):
    rows = base_rows() + [tx("ethereum", "big", "u0", "A", CURRENT, gas=Decimal(30000000), price=Decimal(10**12))]
    assert by_contract(run(spark, rows, base_accounts()))["A"]["gas_spend"] == pytest.approx(30.024)


def test_ties_break_by_contract(spark):
    rows = base_rows()
    rows += [r[:1] + ("K" + r[1],) + r[2:4] + ("K",) + r[5:] for r in rows if r[4] == "A" and r[1][0] == "A"]
    accounts = base_accounts() + [("ethereum", "K", "contract", CREATED, CREATED)]
    ranked = sorted(run(spark, rows, accounts).collect(), key=lambda r: r["rank"])
    assert [r["contract"] for r in ranked][:2] == ["A", "K"]


def test_no_transactions_gives_the_full_schema(spark):
    got = run(spark, [], base_accounts())
    assert got.count() == 0
    assert [f.name for f in got.schema.fields] == [f.name for f in schemas.TREND.fields]
