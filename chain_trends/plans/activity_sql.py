"""Expected-result SQL (DuckDB) for the window activity jobs, at their defaults."""

from chain_trends import CHAINS
from chain_trends.plans.trend_sql import FEE_SQL, FEE_WEI_SQL, MINUTES_INTERVAL, bounds_sql, chain_in

ALL = chain_in(CHAINS)
CHAIN_LIST = "[" + ", ".join(f"'{c}'" for c in CHAINS) + "]"

ELIGIBLE_CALLS_SQL = f"""
SELECT t.chain, t.transaction_hash, t.from_address, t.to_address AS contract, t.gas_used, t.gas_price,
       {FEE_SQL.replace('gas_used', 't.gas_used').replace('gas_price', 't.gas_price')} AS fee,
       t."timestamp", a.created_timestamp AS created_at
FROM chain_transactions t
JOIN chain_accounts a ON t.chain = a.chain AND t.to_address = a.address AND a.type = 'contract'
WHERE t.__confirmed AND t.chain IN {ALL}
  AND NOT EXISTS (SELECT 1 FROM token_contracts k WHERE k.chain = t.chain AND k.contract_address = t.to_address)
  AND NOT EXISTS (SELECT 1 FROM nft_collections k WHERE k.chain = t.chain AND k.contract_address = t.to_address)
"""

TRANSACTION_FEES_SQL = f"""
SELECT chain, transaction_hash, ingested_at, {FEE_WEI_SQL} AS fee_wei, {FEE_SQL} AS fee FROM chain_transactions
"""

NEW_AND_RETURNING_ACCOUNTS_SQL = f"""
WITH {bounds_sql(CHAINS, MINUTES_INTERVAL)},
calls AS (
  SELECT DISTINCT e.chain, e.contract, e.from_address,
         timezone('UTC', e."timestamp") > b.start AS is_current
  FROM ({ELIGIBLE_CALLS_SQL}) e, bounds b
  WHERE timezone('UTC', e."timestamp") > b.previous_start AND timezone('UTC', e."timestamp") <= b.as_of
    AND timezone('UTC', e."timestamp") <> b.start
),
senders AS (
  SELECT chain, contract, from_address, bool_or(is_current) AS in_current, bool_or(NOT is_current) AS in_previous
  FROM calls GROUP BY chain, contract, from_address
)
SELECT chain, contract,
       count(*) FILTER (WHERE in_current AND NOT in_previous) AS new_accounts,
       count(*) FILTER (WHERE in_current AND in_previous) AS returning_accounts,
       count(*) FILTER (WHERE NOT in_current AND in_previous) AS lost_accounts
FROM senders GROUP BY chain, contract
"""

CHAIN_WINDOW_SUMMARY_SQL = f"""
WITH {bounds_sql(CHAINS, MINUTES_INTERVAL)},
rows AS (
  SELECT t.chain, t.transaction_hash, t.from_address, t.to_address, {FEE_SQL} AS fee,
         CASE WHEN timezone('UTC', t."timestamp") > b.start THEN 'current' ELSE 'previous' END AS side
  FROM chain_transactions t, bounds b
  WHERE t.__confirmed AND t.chain IN {ALL}
    AND timezone('UTC', t."timestamp") > b.previous_start AND timezone('UTC', t."timestamp") <= b.as_of
    AND timezone('UTC', t."timestamp") <> b.start
),
counts AS (
  SELECT chain, side, count(DISTINCT transaction_hash) AS transactions, count(DISTINCT from_address) AS senders,
         count(DISTINCT to_address) AS recipients
  FROM rows GROUP BY chain, side
),
gas AS (
  SELECT chain, side, CAST(sum(fee) AS DOUBLE) AS gas_spend
  FROM (SELECT chain, side, transaction_hash, max(fee) AS fee FROM rows GROUP BY chain, side, transaction_hash)
  GROUP BY chain, side
),
cur AS (SELECT * FROM counts JOIN gas USING (chain, side) WHERE side = 'current'),
prev AS (SELECT * FROM counts JOIN gas USING (chain, side) WHERE side = 'previous'),
chains AS (SELECT unnest({CHAIN_LIST}) AS chain)
SELECT ch.chain,
       coalesce(c.transactions, 0) AS transactions, coalesce(p.transactions, 0) AS transactions_previous,
       coalesce(c.senders, 0) AS senders, coalesce(p.senders, 0) AS senders_previous,
       coalesce(c.recipients, 0) AS recipients, coalesce(p.recipients, 0) AS recipients_previous,
       c.gas_spend, p.gas_spend AS gas_spend_previous,
       100 * (coalesce(c.transactions, 0) - coalesce(p.transactions, 0)) / NULLIF(coalesce(p.transactions, 0), 0) AS transactions_growth,
       100 * (coalesce(c.senders, 0) - coalesce(p.senders, 0)) / NULLIF(coalesce(p.senders, 0), 0) AS senders_growth,
       100 * (c.gas_spend - p.gas_spend) / NULLIF(p.gas_spend, 0) AS gas_spend_growth
FROM chains ch LEFT JOIN cur c ON c.chain = ch.chain LEFT JOIN prev p ON p.chain = ch.chain
"""

EXCLUDED_ACTIVITY_SQL = f"""
WITH {bounds_sql(CHAINS, MINUTES_INTERVAL)},
rows AS (
  SELECT t.chain, t.transaction_hash,
    CASE
      WHEN NOT coalesce(t.__confirmed, false) THEN 'unconfirmed'
      WHEN t.to_address IS NULL THEN 'no_recipient'
      WHEN NOT EXISTS (SELECT 1 FROM chain_accounts a WHERE a.chain = t.chain AND a.address = t.to_address AND a.type = 'contract') THEN 'not_a_contract'
      WHEN EXISTS (SELECT 1 FROM token_contracts k WHERE k.chain = t.chain AND k.contract_address = t.to_address) THEN 'token'
      WHEN EXISTS (SELECT 1 FROM nft_collections k WHERE k.chain = t.chain AND k.contract_address = t.to_address) THEN 'collection'
      ELSE 'kept'
    END AS reason
  FROM chain_transactions t, bounds b
  WHERE t.chain IN {ALL} AND timezone('UTC', t."timestamp") > b.start AND timezone('UTC', t."timestamp") <= b.as_of
)
SELECT chain, reason, count(*) AS rows, count(DISTINCT transaction_hash) AS transactions FROM rows GROUP BY chain, reason
"""
