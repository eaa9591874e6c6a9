"""The audience jobs against SQL, in the minute windows and in weeks, where many contracts trend."""

import pytest

from chain_trends.plans import audience, audience_sql
from tests.conftest import assert_matches_sql


def test_launches_match_sql(spark, sf, odd):
    assert_matches_sql(audience.launch_adoption(spark, sf), sf, audience_sql.LAUNCH_ADOPTION_SQL)
    assert_matches_sql(audience.launch_adoption(spark, odd), odd, audience_sql.LAUNCH_ADOPTION_SQL, nonempty=False)


def test_busiest_takes_exact_quotas_with_ties_by_address(spark):
    # Made-up senders: many equally busy ones that share address prefixes.
    rows = [("c", k, f"0x{i * 37 % 500:04x}", 1 + i % 3 // 2) for k in ("a", "b") for i in range(500)]
    senders = spark.createDataFrame(rows, "chain string, contract string, from_address string, sent long")
    quotas = spark.createDataFrame([("c", "a", 170), ("c", "b", 3)], "chain string, contract string, quota long")
    got = {tuple(r) for r in audience.busiest(senders, quotas).collect()}
    want = set()
    for contract, quota in (("a", 170), ("b", 3)):
        best = sorted((r for r in rows if r[1] == contract), key=lambda r: (-r[3], r[2]))
        want |= {r[:3] for r in best[:quota]}
    assert got == want
