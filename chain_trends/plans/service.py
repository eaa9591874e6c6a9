"""Jobs over the trend service's request log: outcomes, cache replay, staleness, load, traffic.

The service answers ``/<chain>/<minutes>`` with the minute trend (windows
of 120 minutes or more are refused with a message) and ``/<chain>_tc/<period>``
with a period report, and caches every answer for 23 hours under a key of
the path and its arguments.  Repeated log lines are copies of one request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends import CHAINS, TREND_CHAINS
from chain_trends.functions.buckets import utc_day, utc_hour
from chain_trends.functions.windows import MINUTE_LIMIT
from chain_trends.functions.windows import PERIODS
from chain_trends.operators.cache import TTL_SECONDS, replay
from chain_trends.sources.tables import read_table

CACHED_OUTCOMES = ("trend", "too_long", "report")
REMOTE_QUERIES = {"trend": 2, "report": 1}
"""Remote queries a cache miss issues: two window queries for a trend, one saved query for a report."""

TREND_ROUTE = "^/(" + "|".join(TREND_CHAINS) + ")/([^/]+)\\z"
REPORT_ROUTE = "^/(" + "|".join(CHAINS) + ")_tc/([^/]+)\\z"
WINDOW_TEXT = "^[+-]?[0-9]+\\z"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; repeated log lines are exact copies."""
    return requests.dropDuplicates(["request_id"])


def classify(requests: DataFrame) -> DataFrame:
    path = F.col("path")
    trend_arg = F.regexp_extract(path, TREND_ROUTE, 2)
    report_arg = F.regexp_extract(path, REPORT_ROUTE, 2)
    is_trend = path.rlike(TREND_ROUTE)
    is_report = path.rlike(REPORT_ROUTE)
    numeric = trend_arg.rlike(WINDOW_TEXT)
    window = trend_arg.try_cast("decimal(38,0)")
    outcome = (
        F.when(is_trend & numeric & (window >= MINUTE_LIMIT), "too_long")
        .when(is_trend & numeric & window.isNotNull(), "trend")
        .when(is_trend & numeric & trend_arg.startswith("-"), "trend")
        .when(is_trend & numeric, "too_long")
        .when(is_trend, "error")
        .when(is_report & report_arg.isin(list(PERIODS)), "report")
        .when(is_report, "error")
        .otherwise("not_found")
    )
    chain = F.when(is_trend, F.regexp_extract(path, TREND_ROUTE, 1)).when(is_report, F.regexp_extract(path, REPORT_ROUTE, 1))
    return requests.select(
        "*",
        outcome.alias("outcome"),
        chain.alias("chain"),
        F.when(is_trend & numeric, trend_arg.try_cast("bigint")).alias("window_minutes"),
        F.when(is_report & report_arg.isin(list(PERIODS)), report_arg).alias("period"),
    )


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How the service answers each logged request: trend, too_long, report, error or not_found."""
    requests = distinct_requests(read_table(spark, folder, "api_requests"))
    return classify(requests).select("request_id", "requested_at", "outcome", "chain", "window_minutes", "period")


def cache_key() -> Column:
    """Path plus the set of decoded argument pairs; order ignored, first value of a repeated name."""
    pairs = F.expr(
        "transform(filter(split(query_string, '&'), x -> x != ''), x -> named_struct("
        "'name', coalesce(try_url_decode(substring_index(x, '=', 1)), substring_index(x, '=', 1)), "
        "'value', CASE WHEN instr(x, '=') > 0 THEN coalesce(try_url_decode(substr(x, instr(x, '=') + 1)), "
        "substr(x, instr(x, '=') + 1)) ELSE '' END))"
    )
    first = F.filter(pairs, lambda x, i: ~F.exists(F.slice(pairs, 1, i), lambda y: y["name"] == x["name"]))
    return F.concat(F.col("path"), F.lit("?"), F.to_json(F.array_sort(first)))


def cache_replay(requests: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Every distinct request with its outcome, ``hit`` and the ``computed_at`` of the answer served."""
    classified = classify(distinct_requests(requests))
    cached = classified.where(F.col("outcome").isin(list(CACHED_OUTCOMES))).withColumn("key", cache_key())
    served = replay(cached.select("request_id", "requested_at", "key"), ttl_seconds)
    return classified.join(served, "request_id", "left").select(
        "request_id",
        "requested_at",
        "path",
        "outcome",
        F.coalesce(F.col("hit"), F.lit(False)).alias("hit"),
        "computed_at",
    )


def request_cache_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and misses of the service's 23-hour answer cache over the request log."""
    replayed = cache_replay(read_table(spark, folder, "api_requests"))
    return replayed.select("request_id", "requested_at", "path", "hit", "computed_at")


def snapshot_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per path and UTC day, how old the answers served from the cache were."""
    replayed = cache_replay(read_table(spark, folder, "api_requests")).where(F.col("computed_at").isNotNull())
    age = F.floor((F.unix_micros("requested_at") - F.unix_micros("computed_at")) / 1_000_000).cast("bigint")
    return replayed.groupBy("path", utc_day("requested_at").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("hit"), 1)).alias("hits"),
        F.max(age).alias("max_age_seconds"),
        F.avg(age).alias("mean_age_seconds"),
    )


def backend_query_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: requests, cache misses and the remote queries those misses issued."""
    replayed = cache_replay(read_table(spark, folder, "api_requests"))
    miss = ~F.col("hit") & F.col("computed_at").isNotNull()
    queries = F.when(miss & (F.col("outcome") == "trend"), REMOTE_QUERIES["trend"]).when(
        miss & (F.col("outcome") == "report"), REMOTE_QUERIES["report"]
    ).otherwise(0)
    return replayed.groupBy(utc_hour("requested_at").alias("hour")).agg(
        F.count("*").alias("requests"),
        F.count(F.when(miss, 1)).alias("misses"),
        F.sum(queries).cast("bigint").alias("remote_queries"),
    )


def route_traffic_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per path as stored and UTC hour: requests, distinct callers and requests with arguments."""
    requests = distinct_requests(read_table(spark, folder, "api_requests"))
    return requests.groupBy("path", utc_hour("requested_at").alias("hour")).agg(
        F.count("*").alias("requests"),
        F.count_distinct("client_id").alias("clients"),
        F.count(F.when(F.col("query_string") != "", 1)).alias("with_arguments"),
    )
