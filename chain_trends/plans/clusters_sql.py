"""Expected-result SQL (DuckDB) for wallet clusters: reachability by a recursive query."""

from chain_trends import CHAINS
from chain_trends.plans.trend_sql import MINUTES_INTERVAL, bounds_sql, chain_in

_COMPONENTS = """
WITH RECURSIVE
w AS (SELECT DISTINCT chain, address FROM chain_accounts WHERE type = 'wallet'),
e AS (
  SELECT DISTINCT t.chain, least(from_address, to_address) AS a, greatest(from_address, to_address) AS b
  FROM chain_transactions t
  WHERE __confirmed AND to_address IS NOT NULL AND from_address <> to_address
    AND EXISTS (SELECT 1 FROM w WHERE w.chain = t.chain AND w.address = t.from_address)
    AND EXISTS (SELECT 1 FROM w WHERE w.chain = t.chain AND w.address = t.to_address)
),
sym AS (SELECT chain, a AS u, b AS v FROM e UNION SELECT chain, b, a FROM e),
reach(chain, node, label) AS (
  SELECT DISTINCT chain, u, u FROM sym
  UNION
  SELECT r.chain, s.v, r.label FROM reach r JOIN sym s ON r.chain = s.chain AND r.node = s.u
),
member AS (SELECT chain, node AS address, min(label) AS cluster_id FROM reach GROUP BY chain, node),
sized AS (SELECT chain, cluster_id, count(*) AS cluster_size FROM member GROUP BY chain, cluster_id)"""

WALLET_CLUSTERS_SQL = _COMPONENTS + """
SELECT m.chain, m.address, m.cluster_id, s.cluster_size FROM member m JOIN sized s USING (chain, cluster_id)
"""

CLUSTER_ADJUSTED_TREND_SQL = _COMPONENTS + f""",
{bounds_sql(CHAINS, MINUTES_INTERVAL)},
calls AS (
  SELECT t.chain, t.transaction_hash, coalesce(m.cluster_id, t.from_address) AS sender, t.to_address AS contract,
         a.created_timestamp AS created_at, timezone('UTC', t."timestamp") AS ts,
         CAST(t.gas_used * t.gas_price AS DECIMAL(38,0)) AS fee_wei
  FROM chain_transactions t
  JOIN chain_accounts a ON t.chain = a.chain AND t.to_address = a.address AND a.type = 'contract'
  LEFT JOIN member m ON m.chain = t.chain AND m.address = t.from_address
  WHERE t.__confirmed AND t.chain IN {chain_in(CHAINS)}
    AND NOT EXISTS (SELECT 1 FROM token_contracts k WHERE k.chain = t.chain AND k.contract_address = t.to_address)
    AND NOT EXISTS (SELECT 1 FROM nft_collections k WHERE k.chain = t.chain AND k.contract_address = t.to_address)
),
cur AS (
  SELECT chain, contract, created_at, count(DISTINCT transaction_hash) AS txns, count(DISTINCT sender) AS active_accounts,
         CAST(sum(fee_wei) AS DOUBLE) / 1e18 AS gas_spend
  FROM calls, bounds WHERE ts > start AND ts <= as_of GROUP BY chain, contract, created_at HAVING count(DISTINCT sender) > 5
),
prev AS (
  SELECT chain, contract, created_at, count(DISTINCT transaction_hash) AS txns_previous,
         count(DISTINCT sender) AS active_accounts_previous, CAST(sum(fee_wei) AS DOUBLE) / 1e18 AS gas_spend_previous
  FROM calls, bounds WHERE ts > previous_start AND ts < start GROUP BY chain, contract, created_at HAVING count(DISTINCT sender) > 5
),
joined AS (
  SELECT c.chain, c.contract, c.txns, c.active_accounts, c.gas_spend, p.txns_previous, p.active_accounts_previous,
         p.gas_spend_previous,
         100 * (c.active_accounts - p.active_accounts_previous) / p.txns_previous AS accounts_percentage_growth,
         100 * (c.txns - p.txns_previous) / p.txns_previous AS txns_percentage_growth,
         100 * (c.gas_spend - p.gas_spend_previous) / p.txns_previous AS gas_spend_percentage_growth
  FROM cur c JOIN prev p ON c.chain = p.chain AND c.contract = p.contract
)
SELECT *, CAST(row_number() OVER (PARTITION BY chain ORDER BY accounts_percentage_growth DESC, contract ASC) AS INTEGER) AS rank
FROM joined WHERE accounts_percentage_growth > 0
"""
