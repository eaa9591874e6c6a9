"""Expected-result SQL (DuckDB) for the dashboard jobs, at their defaults."""

from chain_trends import CHAINS
from chain_trends.plans.activity_sql import ELIGIBLE_CALLS_SQL
from chain_trends.plans.trend_sql import FEE_SQL, MINUTES_INTERVAL, bounds_sql

UTC_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"

DAILY_CONTRACT_ACTIVITY_SQL = f"""
SELECT chain, contract, {UTC_DAY} AS day, count(DISTINCT transaction_hash) AS txns,
       count(DISTINCT from_address) AS active_accounts, CAST(sum(fee) AS DOUBLE) AS gas_spend
FROM ({ELIGIBLE_CALLS_SQL}) GROUP BY chain, contract, {UTC_DAY}
"""

HOURLY_CHAIN_ACTIVITY_SQL = f"""
WITH t AS (
  SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, {FEE_SQL} AS fee
  FROM chain_transactions WHERE __confirmed
),
c AS (
  SELECT chain, hour, count(DISTINCT transaction_hash) AS transactions, count(DISTINCT from_address) AS senders,
         count(DISTINCT to_address) AS recipients,
         count(DISTINCT transaction_hash) FILTER (WHERE to_address IS NULL) AS deployments
  FROM t GROUP BY chain, hour
),
g AS (
  SELECT chain, hour, CAST(sum(f) AS DOUBLE) AS gas_spend
  FROM (SELECT chain, hour, transaction_hash, max(fee) AS f FROM t GROUP BY ALL) GROUP BY chain, hour
)
SELECT c.chain, c.hour, c.transactions, c.senders, c.recipients, c.deployments, g.gas_spend
FROM c JOIN g ON c.chain = g.chain AND c.hour = g.hour
"""

ROLLING_ACTIVE_ACCOUNTS_7D_SQL = f"""
WITH e AS (SELECT DISTINCT chain, contract, from_address, transaction_hash, {UTC_DAY} AS day FROM ({ELIGIBLE_CALLS_SQL})),
days AS (SELECT DISTINCT chain, contract, day FROM e)
SELECT d.chain, d.contract, d.day,
       count(DISTINCT e.from_address) FILTER (WHERE e.day = d.day) AS active_accounts_1d,
       count(DISTINCT e.from_address) AS active_accounts_7d,
       count(DISTINCT e.transaction_hash) AS txns_7d
FROM days d JOIN e ON e.chain = d.chain AND e.contract = d.contract AND e.day BETWEEN d.day - 6 AND d.day
GROUP BY d.chain, d.contract, d.day
"""

TOP_CONTRACTS_BY_GAS_SQL = f"""
SELECT chain, day, rank, contract, gas_spend, txns, active_accounts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY chain, day ORDER BY gas_spend DESC, contract ASC) AS INTEGER) AS rank
  FROM ({DAILY_CONTRACT_ACTIVITY_SQL}) WHERE gas_spend IS NOT NULL
) WHERE rank <= 10
"""

_WINDOW_CALLS = f"""
WITH {bounds_sql(CHAINS, MINUTES_INTERVAL)},
e AS (
  SELECT x.*, CASE WHEN timezone('UTC', x."timestamp") > b.start THEN 'current' ELSE 'previous' END AS side
  FROM ({ELIGIBLE_CALLS_SQL}) x, bounds b
  WHERE timezone('UTC', x."timestamp") > b.previous_start AND timezone('UTC', x."timestamp") <= b.as_of
    AND timezone('UTC', x."timestamp") <> b.start
),
ranked AS (
  SELECT chain, contract, side, count(DISTINCT from_address) AS active_accounts, count(DISTINCT transaction_hash) AS txns,
         CAST(row_number() OVER (PARTITION BY chain, side ORDER BY count(DISTINCT from_address) DESC,
                                 count(DISTINCT transaction_hash) DESC, contract ASC) AS INTEGER) AS rank
  FROM e GROUP BY chain, contract, side
)"""

TOP_CONTRACTS_BY_ACCOUNTS_SQL = _WINDOW_CALLS + """
SELECT chain, rank, contract, active_accounts, txns FROM ranked WHERE side = 'current' AND rank <= 20
"""

RANK_MOVERS_SQL = _WINDOW_CALLS + """,
folded AS (
  SELECT chain, contract, max(rank) FILTER (WHERE side = 'current') AS current_rank,
         max(rank) FILTER (WHERE side = 'previous') AS previous_rank
  FROM ranked GROUP BY chain, contract
)
SELECT chain, contract, current_rank, previous_rank, previous_rank - current_rank AS rank_change
FROM folded WHERE current_rank <= 50 OR previous_rank <= 50
"""

COHORT_RETENTION_WEEKLY_SQL = f"""
WITH w AS (
  SELECT DISTINCT chain, contract, from_address, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
  FROM ({ELIGIBLE_CALLS_SQL})
),
c AS (SELECT chain, contract, from_address, min(week) AS cohort_week FROM w GROUP BY ALL)
SELECT chain, contract, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS accounts
FROM w JOIN c USING (chain, contract, from_address)
GROUP BY chain, contract, cohort_week, week_offset
"""
