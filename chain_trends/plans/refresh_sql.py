"""Expected-result SQL (DuckDB) for the trend over cleaned tables."""

from chain_trends.functions.text import EDGE_SPACE
from chain_trends.plans.feed_sql import TRANSACTIONS_VALIDATE_SQL


def clean(column: str) -> str:
    return f"lower(regexp_replace({column}, '{EDGE_SPACE}', '', 'g'))"


CLEAN_TREND_REFRESH_SQL = f"""WITH merged AS (
  SELECT chain, transaction_hash, lower(from_address) AS sender, lower(to_address) AS contract, timezone('UTC', "timestamp") AS ts, __confirmed,
         CAST(gas_used * gas_price AS DECIMAL(38,0)) AS fee
  FROM ({TRANSACTIONS_VALIDATE_SQL}) WHERE problem IS NULL OR problem = 'case'
  QUALIFY row_number() OVER (PARTITION BY chain, transaction_hash ORDER BY
    ingested_at DESC, coalesce(CAST(__confirmed AS INT), -1) DESC, gas_used IS NOT NULL DESC, lower(to_address) DESC NULLS LAST,
    lower(from_address) DESC, "timestamp" DESC, gas_price DESC NULLS LAST, gas_used DESC NULLS LAST) = 1
),
registry AS (
  SELECT chain, {clean('address')} AS contract, {clean('type')} AS kind, created_timestamp AS created_at
  FROM chain_accounts
  QUALIFY row_number() OVER (PARTITION BY chain, {clean('address')} ORDER BY
    indexed_at DESC, created_timestamp DESC NULLS LAST, coalesce({clean('type')} = 'contract', false) DESC) = 1
),
excluded AS (
  SELECT chain, {clean('contract_address')} AS contract FROM token_contracts WHERE contract_address IS NOT NULL
  UNION SELECT chain, {clean('contract_address')} FROM nft_collections WHERE contract_address IS NOT NULL
),
ends AS (SELECT max(ts) AS as_of FROM merged),
windows AS (
  SELECT chain, contract, created_at, ts > as_of - INTERVAL 1 HOUR AS is_current, count(*) AS txns, count(DISTINCT sender) AS accounts,
         CAST(sum(fee) AS DOUBLE) / 1e18 AS gas
  FROM merged JOIN registry USING (chain, contract), ends
  WHERE __confirmed AND kind = 'contract' AND (chain, contract) NOT IN (FROM excluded)
    AND ts > as_of - INTERVAL 2 HOUR AND ts <> as_of - INTERVAL 1 HOUR
  GROUP BY ALL HAVING count(DISTINCT sender) > 5
)
SELECT chain, contract, c.created_at, c.txns, c.accounts AS active_accounts, c.gas AS gas_spend,
       p.txns AS txns_previous, p.accounts AS active_accounts_previous, p.gas AS gas_spend_previous,
       100 * (c.accounts - p.accounts) / p.txns AS accounts_percentage_growth, 100 * (c.txns - p.txns) / p.txns AS txns_percentage_growth,
       100 * (c.gas - p.gas) / p.txns AS gas_spend_percentage_growth,
       CAST(row_number() OVER (PARTITION BY chain ORDER BY 100 * (c.accounts - p.accounts) / p.txns DESC, contract) AS INTEGER) AS rank
FROM (FROM windows WHERE is_current) c JOIN (FROM windows WHERE NOT is_current) p USING (chain, contract)
WHERE c.accounts > p.accounts
"""
