"""Expected-result SQL (DuckDB) for the audience jobs."""

from chain_trends import CHAINS
from chain_trends.plans.activity_sql import ELIGIBLE_CALLS_SQL
from chain_trends.plans.trend_sql import MINUTES_INTERVAL, bounds_sql, trend_sql


def window_calls_sql(interval: str) -> str:
    return f"""{bounds_sql(CHAINS, interval)},
trend AS ({trend_sql(CHAINS, interval)}),
calls AS (SELECT *, timezone('UTC', "timestamp") AS ts FROM ({ELIGIBLE_CALLS_SQL}))"""


def sender_concentration_sql(interval: str = MINUTES_INTERVAL) -> str:
    return f"""
WITH {window_calls_sql(interval)},
sent AS (SELECT DISTINCT chain, contract, from_address, transaction_hash FROM calls, bounds WHERE ts > start AND ts <= as_of),
senders AS (
  SELECT chain, contract, from_address, row_number() OVER (PARTITION BY chain, contract ORDER BY count(*) DESC, from_address) AS place
  FROM sent GROUP BY chain, contract, from_address
)
SELECT t.chain, t.contract, t.txns, t.active_accounts, (t.active_accounts + 99) // 100 AS top_senders,
       count(DISTINCT transaction_hash) AS top_txns, count(DISTINCT transaction_hash) / t.txns AS top_share
FROM trend t JOIN senders USING (chain, contract) JOIN sent USING (chain, contract, from_address)
WHERE place <= (t.active_accounts + 99) // 100
GROUP BY t.chain, t.contract, t.txns, t.active_accounts
"""


def growth_sources_sql(interval: str = MINUTES_INTERVAL) -> str:
    return f"""
WITH {window_calls_sql(interval)},
before AS (SELECT DISTINCT chain, contract, from_address FROM calls, bounds WHERE ts > previous_start AND ts < start),
fresh AS (
  SELECT DISTINCT chain, contract, from_address FROM calls SEMI JOIN trend USING (chain, contract), bounds WHERE ts > start AND ts <= as_of
  EXCEPT SELECT * FROM before
)
SELECT f.chain, f.contract, b.contract AS source_contract, count(*) AS accounts, any_value(n.new_accounts) AS new_accounts,
       count(*) / any_value(n.new_accounts) AS share
FROM fresh f
JOIN (SELECT chain, contract, count(*) AS new_accounts FROM fresh GROUP BY ALL) n ON n.chain = f.chain AND n.contract = f.contract
LEFT JOIN before b ON b.chain = f.chain AND b.from_address = f.from_address
GROUP BY f.chain, f.contract, b.contract
"""


SENDER_CONCENTRATION_SQL = sender_concentration_sql()
GROWTH_SOURCES_SQL = growth_sources_sql()

LAUNCH_ADOPTION_SQL = f"""
WITH launches AS (
  SELECT chain, address AS contract, min(created_timestamp) AS created FROM chain_accounts a WHERE type = 'contract'
  GROUP BY chain, address HAVING min(created_timestamp) >= (SELECT min("timestamp") FROM chain_transactions t WHERE t.chain = a.chain)
),
aged AS (
  SELECT DISTINCT chain, contract, created, from_address, transaction_hash,
         CAST((epoch_us("timestamp") - epoch_us(created)) // 86400000000 AS INTEGER) AS age_days
  FROM ({ELIGIBLE_CALLS_SQL}) JOIN launches USING (chain, contract) WHERE "timestamp" >= created
)
SELECT chain, contract, created AS created_at, age_days, count(DISTINCT transaction_hash) AS txns, count(DISTINCT from_address) AS active_accounts,
       count(DISTINCT from_address) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM aged b WHERE b.chain = a.chain AND b.contract = a.contract AND b.from_address = a.from_address AND b.age_days < a.age_days
       )) AS new_accounts,
       (SELECT count(DISTINCT from_address) FROM aged b WHERE b.chain = a.chain AND b.contract = a.contract AND b.age_days <= a.age_days) AS accounts_to_date
FROM aged a GROUP BY chain, contract, created, age_days
"""
