"""Exact answers, strict patterns and parameter handling on small cases made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from chain_trends.functions.addresses import ADDRESS_PATTERN, HASH_PATTERN, has_upper_hex
from chain_trends.operators.components import connected_components
from chain_trends.plans import service, trending


def test_route_and_report_rows_are_exact(spark, sf):
    route = {tuple(r) for r in trending.trending_ethereum(spark, sf).collect()}
    assert route == {tuple(r) for r in trending.trending_contracts(spark, sf, chains=["ethereum"]).collect()}
    report = {tuple(r) for r in trending.report_week(spark, sf).collect()}
    plain = trending.trending(spark, sf, trending.CHAINS, trending.period("week"))
    assert report == {tuple(r) for r in plain.collect()} and report


def test_a_final_newline_is_not_part_of_a_valid_text(spark):
    cases = [("0x" + "a" * 64, HASH_PATTERN), ("0x" + "a" * 40, ADDRESS_PATTERN), ("60", service.WINDOW_TEXT)]
    rows = spark.createDataFrame([(text, text + "\n", pattern) for text, pattern in cases], "good string, bad string, pattern string")
    assert rows.where(F.expr("rlike(good, pattern) and not rlike(bad, pattern)")).count() == len(cases)


def test_upper_case_is_seen_anywhere(spark):
    assert spark.range(1).select(has_upper_hex(F.concat(F.lit("0x"), F.repeat(F.lit("a"), F.lit(1 << 20)), F.lit("B")))).first()[0]


def test_chains_are_a_set_in_snapshot_parameters():
    both = trending.trend_parameters("trending_contracts", ["polygon", "ethereum", "polygon"])
    assert both == trending.trend_parameters("trending_contracts", ["ethereum", "polygon"])
    assert trending.trend_parameters("trending_contracts", "polygon")["chains"] == ["polygon"]
    assert trending.trend_parameters("trending_own_previous", ["base"])["chains"] == ["base"]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([("g", i, i + 1) for i in range(200)] + [("g", 900, 901)], "graph string, a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {900: 900, 901: 900}
