"""Saved response bodies of any size and shape; all bodies here are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chain_trends.plans.payloads import parsed_responses, usable_entries
from tests.conftest import rows_of


def responses(spark, *bodies):
    rows = [(i, 1, "ethereum", 60, "current", 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "response_id bigint, fetch_id bigint, chain string, window_minutes int, side string, status_code int, body string"
    )


@pytest.mark.parametrize("megabytes", [20, 140])
def test_large_bodies_are_usable(spark, megabytes):
    entry = F.lit('{"contract": "0x' + "a" * 1000 + '", "txns": 5}')
    body = F.concat(F.lit('{"results": ['), F.array_join(F.array_repeat(entry, megabytes * 1024), ","), F.lit("]}"))
    found = usable_entries(responses(spark, "").withColumn("body", body))
    assert found.agg(F.count("position"), F.sum("txns")).first() == (megabytes * 1024, 5 * megabytes * 1024)


def test_reasons(spark):
    bodies = {
        '{"results": []}': None,
        '{"other": {"a": 1, "a": 2}, "results": [{"txns": 1, "txns": 2}]}': None,
        '{"results": []} x': "not_json",
        '{"results": []}] x': "not_json",
        "": "not_json",
        None: "not_json",
        "1, 2": "not_json",
        '{"results": []}, "more": 1': "not_json",
        '{"results": []}], "more": [1': "not_json",
        '{"results": [NaN]}': "not_json",
        '[{"results": []}]': "no_results",
        '{"results": null}': "no_results",
        '{"results": {"a": 1}}': "no_results",
        "null": "no_results",
    }
    found = parsed_responses(responses(spark, *bodies)).orderBy("response_id").select("reason")
    assert [r[0] for r in found.collect()] == list(bodies.values())


@pytest.mark.parametrize("depth", [900, 1100, 5000])
def test_bodies_of_any_depth_are_usable(spark, depth):
    deep, entry = "[" * depth + "]" * depth, '{"contract": "0xa", "txns": 5}'
    bodies = [f'{{"other": {deep}, "results": [{entry}]}}', f'{{"results": [{{"other": {deep}}}, {entry}]}}', f'{{"results": [{entry}]}}' + "]" * depth]
    found = parsed_responses(responses(spark, *bodies)).orderBy("response_id").select("reason", F.size("results")).collect()
    assert [r[0] for r in found] == [None, None, "not_json"] and [r[1] for r in found[:2]] == [1, 2]
    assert rows_of(usable_entries(responses(spark, *bodies)).where("response_id = 0").select("contract", "txns")) == [("0xa", 5)]


def test_long_numbers_are_valid(spark):
    body = f'{{"results": [{{"txns": {"1" * 1100}, "active_accounts": 7}}]}}'
    assert rows_of(usable_entries(responses(spark, body)).select("txns", "active_accounts")) == [(None, 7)]


def test_only_objects_fill_columns(spark):
    inner = r'{\"contract\": \"0xa\", \"txns\": 5}'
    entries = [f'"{inner}"', f'" {inner}"', '[{"contract": "0xa", "txns": 5}]', '"{}"', "{}", '{"contract": "{x", "txns": 6}', f'{{"contract": "a,\\"{{", "txns": 7}}']
    found = usable_entries(responses(spark, '{"results": [' + ", ".join(entries) + "]}")).orderBy("position").select("contract", "txns")
    assert rows_of(found) == [(None, None)] * 5 + [("{x", 6), ('a,"{', 7)]


def test_whole_numbers_are_exact(spark):
    numbers = ["9007199254740993", "9223372036854775807", "9223372036854775808", "5.0", "5.5", '"7"', "1e3", "null", "true"]
    body = '{"results": [' + ", ".join(f'{{"txns": {n}}}' for n in numbers) + ', 5, "x", null]}'
    found = usable_entries(responses(spark, body)).orderBy("position").select("txns")
    assert [r[0] for r in found.collect()] == [9007199254740993, 9223372036854775807, None, 5, None, None, 1000, None, None, None, None, None]


def test_times_without_a_zone_are_utc(spark):
    midnight = datetime(2024, 1, 1)
    times = {
        "2024-01-01T00:00:00": midnight,
        "2024-01-01 00:00": midnight,
        "2024-01-01": midnight,
        "2024-01-01T02:00:00+02:00": midnight,
        "12:30": None,
        "2024-13-01T00:00:00": None,
        "soon": None,
    }
    body = '{"results": [' + ", ".join(f'{{"created_at": "{t}"}}' for t in times) + "]}"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = usable_entries(responses(spark, body)).orderBy("position").select(F.unix_seconds("created_at"))
        seconds = [r[0] for r in rows_of(found)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == [None if t is None else 1704067200 for t in times.values()]
