"""Dashboard jobs against their expected-result SQL."""

import pytest

from chain_trends.plans import dashboards, dashboards_sql
from tests.conftest import assert_matches_sql

CASES = [
    (dashboards.daily_contract_activity, dashboards_sql.DAILY_CONTRACT_ACTIVITY_SQL),
    (dashboards.hourly_chain_activity, dashboards_sql.HOURLY_CHAIN_ACTIVITY_SQL),
    (dashboards.rolling_active_accounts_7d, dashboards_sql.ROLLING_ACTIVE_ACCOUNTS_7D_SQL),
    (dashboards.top_contracts_by_gas, dashboards_sql.TOP_CONTRACTS_BY_GAS_SQL),
    (dashboards.top_contracts_by_accounts, dashboards_sql.TOP_CONTRACTS_BY_ACCOUNTS_SQL),
    (dashboards.rank_movers, dashboards_sql.RANK_MOVERS_SQL),
    (dashboards.cohort_retention_weekly, dashboards_sql.COHORT_RETENTION_WEEKLY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_matches_sql(spark, sf, job, sql):
    assert_matches_sql(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job, sql", CASES, ids=IDS)
def test_odd_rows_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql, nonempty=False)
