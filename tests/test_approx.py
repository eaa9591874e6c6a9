"""Approximate jobs checked against exact brute-force answers and their error bounds."""

from pyspark.sql import functions as F

from chain_trends.operators.activity import distinct_count
from chain_trends.plans import approx, dashboards_sql, diagnostics
from tests.conftest import duck, rows_of


def test_daily_active_accounts_within_bound(spark, sf):
    got = {r[:3]: r[3:] for r in rows_of(approx.approx_daily_active_accounts(spark, sf))}
    exact = {r[:3]: r[3:] for r in duck(sf).execute(dashboards_sql.DAILY_CONTRACT_ACTIVITY_SQL).fetchall()}
    exact = {(c, k, d): v for (c, k, d), v in exact.items()}
    assert set(got) == set(exact) and got
    for key, (estimate, txns) in got.items():
        want_txns, want_accounts = exact[key][0], exact[key][1]
        assert txns == want_txns
        assert abs(estimate - want_accounts) <= max(0.05 * want_accounts, 1)


def test_chain_daily_senders_within_two_percent(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r[:2]: r[2:] for r in rows_of(approx.approx_chain_daily_senders(spark, folder))}
    exact = duck(folder).execute(
        "SELECT chain, CAST(timezone('UTC', \"timestamp\") AS DATE), count(DISTINCT from_address), "
        "count(DISTINCT transaction_hash) FROM chain_transactions WHERE __confirmed GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for chain, day, senders, txns in exact:
        estimate, transactions = got[(chain, day)]
        assert transactions == txns
        assert abs(estimate - senders) <= 0.02 * senders


def test_gas_quantiles_are_present_values_at_the_right_rank(spark, sf):
    got = rows_of(approx.gas_price_quantiles_approx(spark, sf))
    con = duck(sf)
    groups = {}
    for chain, hour, price in con.execute(
        "SELECT chain, timezone('UTC', date_trunc('hour', timezone('UTC', \"timestamp\"))), CAST(gas_price AS DOUBLE) "
        "FROM chain_transactions WHERE __confirmed AND gas_price IS NOT NULL"
    ).fetchall():
        groups.setdefault((chain, hour.replace(tzinfo=None)), []).append(price)
    assert len(got) == len(groups)
    for chain, hour, n, *ps in got:
        values = sorted(groups[(chain, hour)])
        assert n == len(values)
        for q, p in zip((0.5, 0.9, 0.99), ps):
            assert p in values
            lo = sum(v < p for v in values)
            hi = sum(v <= p for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf):
    got = {(r[0], r[1], r[2]): r[3] for r in rows_of(approx.heavy_hitter_recipients(spark, sf))}
    con = duck(sf)
    exact = con.execute(
        "SELECT chain, d, to_address, c, sum(c) OVER (PARTITION BY chain, d) FROM ("
        "SELECT chain, CAST(timezone('UTC', \"timestamp\") AS DATE) AS d, to_address, count(*) AS c "
        "FROM chain_transactions WHERE __confirmed AND to_address IS NOT NULL GROUP BY ALL)"
    ).fetchall()
    assert got
    for chain, day, address, rows, n in exact:
        key = (chain, day, address)
        if rows > 0.01 * n:
            assert key in got
        if rows <= 0.009 * n:
            assert key not in got
        if key in got:
            assert abs(got[key] - rows) <= 0.001 * n


def test_heavy_hitters_match_exact_sql(spark, sf):
    from chain_trends.plans import approx_sql
    from tests.conftest import assert_matches_sql

    assert_matches_sql(approx.heavy_hitter_recipients(spark, sf), sf, approx_sql.HEAVY_HITTER_RECIPIENTS_SQL)


def test_sketches_stay_within_two_percent_for_small_and_large_groups(spark):
    sizes = {f"{kind}{i}": n for kind, n, many in (("small", 30, 3000), ("middle", 2_000, 60), ("large", 100_000, 8)) for i in range(many)}
    groups = spark.createDataFrame([*sizes.items()], "name string, n int")
    values = groups.select("name", F.explode(F.sequence(F.lit(1), "n")).alias("i")).select("name", F.sha2(F.concat("name", F.col("i").cast("string")), 256).alias("v"))
    for r in values.groupBy("name").agg(distinct_count("v", approx.FINE_BITS).alias("n")).collect():
        assert abs(r.n - sizes[r.name]) <= 0.02 * sizes[r.name], r


def test_approx_trend_writes_repeated_keys(spark, odd, tmp_path):
    approx.approx_trending_contracts(spark, odd, minutes="month", repeated_keys=f"{tmp_path}/repeated").collect()
    written = spark.read.parquet(f"{tmp_path}/repeated")
    exact = diagnostics.duplicate_keys(spark, odd, minutes="month")
    assert written.columns == exact.columns and sorted(rows_of(written), key=str) == sorted(rows_of(exact), key=str)
