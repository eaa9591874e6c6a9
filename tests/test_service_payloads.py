"""Request-log and saved-payload jobs against their expected-result SQL."""

import pytest

from chain_trends.plans import payloads, payloads_sql, service, service_sql
from tests.conftest import assert_matches_sql

CASES = [
    (payloads.payload_quarantine, payloads_sql.PAYLOAD_QUARANTINE_SQL),
    (payloads.payload_results, payloads_sql.PAYLOAD_RESULTS_SQL),
    (payloads.payload_trend, payloads_sql.PAYLOAD_TREND_SQL),
    (payloads.payload_entry_audit, payloads_sql.PAYLOAD_ENTRY_AUDIT_SQL),
    (payloads.fetch_window_skew, payloads_sql.FETCH_WINDOW_SKEW_SQL),
    (service.request_outcomes, service_sql.REQUEST_OUTCOMES_SQL),
    (service.route_traffic_hourly, service_sql.ROUTE_TRAFFIC_HOURLY_SQL),
    (service.request_cache_replay, service_sql.REQUEST_CACHE_REPLAY_SQL),
    (service.snapshot_staleness, service_sql.SNAPSHOT_STALENESS_SQL),
    (service.backend_query_load, service_sql.BACKEND_QUERY_LOAD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sf, sql, nonempty=job is not payloads.payload_quarantine)


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_odd_rows_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql, nonempty=False)
