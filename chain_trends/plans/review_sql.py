"""Expected-result SQL (DuckDB) for the trend's revisions and its backtest.

Every whole hour is joined with the raw rows of its windows, once for what
had arrived by then and once for everything.
"""

from chain_trends import CHAINS
from chain_trends.plans.trend_sql import chain_in

N = "INTERVAL 60 MINUTE"

INSTANTS = f"""span AS (
  SELECT timezone('UTC', min("timestamp")) AS lo, timezone('UTC', max("timestamp")) AS hi
  FROM chain_transactions WHERE chain IN {chain_in(CHAINS)}
),
instants AS (
  SELECT unnest(generate_series(date_trunc('hour', lo + INTERVAL '3599.999999' SECOND), date_trunc('hour', hi), INTERVAL 1 HOUR)) AS as_of FROM span
),
listed AS (SELECT chain, contract_address FROM token_contracts UNION ALL SELECT chain, contract_address FROM nft_collections)"""

CALLS = """
  SELECT t.chain, t.to_address AS contract, t.transaction_hash, t.from_address, a.created_timestamp, timezone('UTC', t."timestamp") AS ts,
         timezone('UTC', greatest(t.ingested_at, a.indexed_at)) AS known_at
  FROM chain_transactions t JOIN chain_accounts a ON a.chain = t.chain AND a.address = t.to_address AND a.type = 'contract'
  WHERE t.__confirmed AND NOT EXISTS (FROM listed l WHERE l.chain = t.chain AND l.contract_address = t.to_address)
"""

TREND_REVISIONS_SQL = f"""WITH {INSTANTS},
calls AS ({CALLS}),
groups AS (
  SELECT version, as_of, chain, contract, created_timestamp, ts > as_of - {N} AS is_current,
         count(DISTINCT transaction_hash) AS txns, count(DISTINCT from_address) AS accounts
  FROM (VALUES ('live'), ('final')) AS versions(version), instants JOIN calls ON ts > as_of - {N} - {N} AND ts <= as_of AND ts <> as_of - {N}
  WHERE version = 'final' OR known_at <= as_of
  GROUP BY ALL HAVING count(DISTINCT from_address) > 5
),
repeated AS (SELECT 1 FROM groups GROUP BY version, as_of, chain, contract, is_current HAVING count(*) > 1),
trends AS (
  SELECT c.version, c.as_of, c.chain, c.contract, c.accounts, 100 * (c.accounts - p.accounts) / p.txns AS growth,
         CAST(row_number() OVER (PARTITION BY c.version, c.as_of, c.chain ORDER BY 100 * (c.accounts - p.accounts) / p.txns DESC, c.contract) AS INTEGER) AS rank
  FROM groups c JOIN groups p USING (version, as_of, chain, contract)
  WHERE c.is_current AND NOT p.is_current AND c.accounts > p.accounts
)
SELECT timezone('UTC', as_of) AS as_of, chain, contract,
       CASE WHEN f.rank IS NULL THEN 'live_only' WHEN l.rank IS NULL THEN 'final_only' ELSE 'both' END AS outcome,
       l.accounts AS live_active_accounts, f.accounts AS final_active_accounts,
       l.growth AS live_accounts_growth, f.growth AS final_accounts_growth, l.rank AS live_rank, f.rank AS final_rank
FROM (FROM trends WHERE version = 'live') l FULL JOIN (FROM trends WHERE version = 'final') f USING (as_of, chain, contract)
WHERE CASE WHEN (SELECT count(*) FROM repeated) > 0 THEN error('repeated contract after the thresholds') ELSE true END
"""

TREND_BACKTEST_SQL = f"""WITH {INSTANTS},
calls AS ({CALLS}),
used AS (SELECT as_of FROM instants WHERE as_of + {N} <= (SELECT timezone('UTC', max("timestamp")) FROM chain_transactions)),
groups AS (
  SELECT as_of, chain, contract, created_timestamp, ts > as_of - {N} AS is_current, count(DISTINCT from_address) AS accounts
  FROM used JOIN calls ON ts > as_of - {N} - {N} AND ts <= as_of AND ts <> as_of - {N}
  GROUP BY ALL HAVING count(DISTINCT from_address) > 5
),
repeated AS (SELECT 1 FROM groups GROUP BY as_of, chain, contract, is_current HAVING count(*) > 1),
cases AS (
  SELECT c.as_of, c.chain, c.contract, c.accounts, p.accounts AS before, c.accounts > p.accounts AS trending,
         (SELECT count(DISTINCT from_address) FROM calls n
          WHERE n.chain = c.chain AND n.contract = c.contract AND n.ts > c.as_of AND n.ts <= c.as_of + {N}) AS next
  FROM groups c JOIN groups p USING (as_of, chain, contract) WHERE c.is_current AND NOT p.is_current
)
SELECT chain, trending, count(*) AS cases, count(*) FILTER (WHERE next > accounts) AS grew_next,
       count(*) FILTER (WHERE next > before) AS above_previous, count(*) FILTER (WHERE next > accounts) / count(*) AS grew_next_share,
       count(*) FILTER (WHERE next > before) / count(*) AS above_previous_share
FROM cases
WHERE CASE WHEN (SELECT count(*) FROM repeated) > 0 THEN error('repeated contract after the thresholds') ELSE true END
GROUP BY chain, trending
"""
