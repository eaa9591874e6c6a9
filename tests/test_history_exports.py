"""Trend history, JSON records and snapshots."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from chain_trends import schemas
from chain_trends.plans import exports, trending
from chain_trends.session import new_work_dir
from chain_trends.sources import fs
from chain_trends.sources.records import read_records, write_records
from tests.conftest import rows_of

UTC = timezone.utc


def test_records_keep_nulls_and_round_trip(spark):
    rows = [("ethereum", "0xa", 12, 9, None, datetime(2023, 1, 1), 8, 6, 0.016, None, 37.5, 50.0, None, 1)]
    df = spark.createDataFrame(rows, schemas.TREND)
    path = new_work_dir(spark, "test-records")
    write_records(df, path)
    line = spark.read.text(path).first()[0]
    record = json.loads(line)
    assert list(record) == df.columns
    assert record["gas_spend"] is None and record["created_at_y"] is None
    assert record["created_at_x"] == "2023-01-01T00:00:00.000Z"
    assert rows_of(read_records(spark, path, schemas.TREND)) == rows_of(df)


def test_records_export_matches_trend(spark, sf):
    out = exports.trend_records_export(spark, sf, "report_week")
    trend = rows_of(trending.trend_result(spark, sf, trending.trend_parameters("report_week")))
    got = [json.loads(r[2]) for r in out.collect()]
    assert len(got) == len(trend) > 0
    assert {(g["chain"], g["contract"]) for g in got} == {(t[0], t[1]) for t in trend}


def test_snapshot_serves_fresh_and_recomputes_stale(spark, sf):
    store = new_work_dir(spark, "test-snapshots")
    as_of = datetime(2024, 2, 29, 23, 0, tzinfo=UTC)
    first = exports.trend_snapshot(spark, sf, "trending_contracts", as_of=as_of, store=store)
    assert first.where(F.col("computed_at") != as_of.replace(tzinfo=None)).count() == 0
    later = exports.trend_snapshot(spark, sf, "trending_contracts", as_of=as_of + timedelta(hours=22), store=store)
    assert {r["computed_at"] for r in later.collect()} <= {as_of.replace(tzinfo=None)}
    stale = exports.trend_snapshot(spark, sf, "trending_contracts", as_of=as_of + timedelta(hours=23), store=store)
    assert {r["computed_at"] for r in stale.collect()} <= {(as_of + timedelta(hours=23)).replace(tzinfo=None)}
    other = exports.trend_snapshot(spark, sf, "trending_ethereum", as_of=as_of + timedelta(hours=1), store=store)
    assert {r["computed_at"] for r in other.collect()} <= {(as_of + timedelta(hours=1)).replace(tzinfo=None)}
    assert len(fs.child_names(spark, store)) == 2


def test_unknown_trend_query(spark):
    with pytest.raises(ValueError):
        exports.trend_records_export(spark, "/nonexistent", "trending_solana")
