"""Revisions and backtest of the trend: against SQL, and on made-up chains with late rows."""

from datetime import datetime, timedelta, timezone

import pytest

from chain_trends import schemas
from chain_trends.plans import review, review_sql, trending
from chain_trends.session import new_work_dir
from tests.conftest import assert_matches_sql, duck, rows_of

CASES = [(review.trend_revisions, review_sql.TREND_REVISIONS_SQL), (review.trend_backtest, review_sql.TREND_BACKTEST_SQL)]
NOON = datetime(2024, 1, 5, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, name):
    folder = f"{data_root}/{name}"
    try:
        duck(folder).execute(sql).fetchall()
    except Exception:  # a repeated key: the job must fail too
        with pytest.raises(Exception, match="more than one group"):
            job(spark, folder).collect()
    else:
        assert_matches_sql(job(spark, folder), folder, sql, nonempty=name != "odd")


@pytest.fixture(scope="module")
def late_chain(spark):
    """Made-up calls: contract 0xa grows but half of its rows arrive late; 0xb shrinks at first and was indexed late; 0xc grows and falls."""
    rows = []

    def call(contract: str, minute: int, senders: int, late: int = 0, first: int = 0) -> None:
        for i in range(first, first + senders):
            at = NOON + timedelta(minutes=minute)
            rows.append(("base", f"{contract}{minute}{i}", 1, f"s{i}", contract, None, None, at, True, at + timedelta(minutes=late)))

    call("0xa", -90, 6), call("0xa", -30, 6), call("0xa", -20, 6, late=60, first=6), call("0xa", 30, 20)
    call("0xb", -90, 6), call("0xb", -30, 9), call("0xb", 30, 7)
    call("0xc", -90, 9), call("0xc", -30, 7), call("0xc", 60, 8)
    folder, created = new_work_dir(spark, "test-late-chain"), NOON - timedelta(days=9)
    accounts = [("base", c, "contract", created, NOON + timedelta(hours=2) if c == "0xb" else created) for c in ("0xa", "0xb", "0xc")]
    tables = {"chain_transactions": rows + rows[:5], "chain_accounts": accounts + accounts, "token_contracts": [], "nft_collections": []}
    for name, content in tables.items():
        spark.createDataFrame(content, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_late_rows_revise_the_trend(spark, late_chain):
    got = rows_of(review.trend_revisions(spark, late_chain, start=NOON, end=NOON + timedelta(hours=1)))
    noon = NOON.replace(tzinfo=None)
    assert sorted(got) == [
        (noon, "base", "0xa", "final_only", None, 12, None, 100.0, None, 1),
        (noon, "base", "0xb", "final_only", None, 9, None, 50.0, None, 2),
    ]
    live = rows_of(trending.trending_contracts(spark, late_chain, as_of=NOON).select("contract", "rank"))
    assert sorted(live) == [("0xa", 1), ("0xb", 2)]


def test_backtest_counts_the_following_window(spark, late_chain):
    got = rows_of(review.trend_backtest(spark, late_chain, start=NOON, end=NOON + timedelta(hours=5)))
    # At noon 0xa goes on growing (20 after 12) and 0xb does not (7 after 9); 0xc, not trending, grows again (8 after 7).
    assert sorted(got) == [("base", False, 1, 1, 0, 1.0, 0.0), ("base", True, 2, 1, 2, 0.5, 1.0)]
    assert rows_of(review.trend_backtest(spark, late_chain, start=NOON + timedelta(hours=1), end=NOON + timedelta(hours=5))) == []
