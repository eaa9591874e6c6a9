"""Wallet clusters and the cluster-adjusted trend."""

import pytest

from chain_trends.operators.components import connected_components
from chain_trends.plans import clusters, clusters_sql, trending
from tests.conftest import assert_matches_sql, rows_of


def test_components_of_a_small_graph(spark):
    # a path 5-4-3-2-1, a triangle and a pair on another graph sharing names
    edges = [("g", "5", "4"), ("g", "4", "3"), ("g", "3", "2"), ("g", "2", "1"), ("g", "x", "y"), ("g", "y", "z"),
             ("g", "z", "x"), ("h", "1", "9"), ("g", "q", "q")]
    df = spark.createDataFrame(edges, "graph string, a string, b string")
    got = sorted(rows_of(connected_components(df)))
    want = sorted([("g", n, "1") for n in "12345"] + [("g", n, "x") for n in "xyz"] + [("h", "1", "1"), ("h", "9", "1")])
    assert got == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_wallet_clusters_match_sql(spark, sf, odd, which):
    folder = sf if which == "sf" else odd
    assert_matches_sql(clusters.wallet_clusters(spark, folder), folder, clusters_sql.WALLET_CLUSTERS_SQL)


def test_cluster_trend_matches_sql_and_never_exceeds(spark, sf):
    got = assert_matches_sql(clusters.cluster_adjusted_trend(spark, sf, minutes=119), sf,
                             clusters_sql.CLUSTER_ADJUSTED_TREND_SQL.replace("INTERVAL 60 MINUTE", "INTERVAL 119 MINUTE"),
                             nonempty=False)
    plain = {(r[0], r[1]): r[3] for r in rows_of(trending.trending_contracts(spark, sf, minutes=119))}
    for row in got:
        if (row[0], row[1]) in plain:
            assert row[3] <= plain[(row[0], row[1])]


def test_cluster_trend_default_matches_sql(spark, sf):
    assert_matches_sql(clusters.cluster_adjusted_trend(spark, sf), sf, clusters_sql.CLUSTER_ADJUSTED_TREND_SQL, nonempty=False)
