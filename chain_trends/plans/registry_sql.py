"""Expected-result SQL (DuckDB) for the registry and address jobs."""

from chain_trends.functions.text import EDGE_SPACE


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '{EDGE_SPACE}', '', 'g')"

ACCOUNTS_LATEST_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chain, address ORDER BY indexed_at DESC,
            created_timestamp IS NOT NULL DESC, created_timestamp DESC NULLS LAST, type DESC NULLS LAST) AS pick
  FROM chain_accounts
),
versions AS (
  SELECT chain, address,
         count(DISTINCT created_timestamp) + max(CASE WHEN created_timestamp IS NULL THEN 1 ELSE 0 END) AS versions
  FROM chain_accounts GROUP BY chain, address
)
SELECT r.chain, r.address, r.type, lower({_strip('r.type')}) AS type_normalized, r.created_timestamp, r.indexed_at,
       CAST(v.versions AS BIGINT) AS versions
FROM ranked r JOIN versions v USING (chain, address) WHERE pick = 1
"""

ACCOUNTS_TYPE_AUDIT_SQL = f"""
SELECT chain, type, count(*) AS rows, count(DISTINCT address) AS addresses, lower({_strip('type')}) AS normalized,
       coalesce(type = 'contract', false) AS counts_as_contract
FROM chain_accounts GROUP BY chain, type
"""

ACCOUNTS_DUPLICATE_CREATION_SQL = """
SELECT chain, address, count(*) AS rows, list_sort(list_distinct(list(created_timestamp))) AS created_times,
       bool_or(created_timestamp IS NULL) AS has_null, list_sort(list_distinct(list(type))) AS types
FROM chain_accounts GROUP BY chain, address
HAVING count(DISTINCT created_timestamp) + max(CASE WHEN created_timestamp IS NULL THEN 1 ELSE 0 END) >= 2
"""

_LISTS = """
SELECT chain, contract_address, 'token' AS list FROM token_contracts WHERE contract_address IS NOT NULL
UNION ALL
SELECT chain, contract_address, 'collection' AS list FROM nft_collections WHERE contract_address IS NOT NULL
"""

EXCLUSION_LISTS_CLEAN_SQL = f"""
SELECT chain, lower({_strip('contract_address')}) AS address, list, count(*) AS listed_rows
FROM ({_LISTS}) GROUP BY chain, lower({_strip('contract_address')}), list
"""

EXCLUSION_OVERLAP_SQL = f"""
SELECT chain, contract_address, count(*) FILTER (WHERE list = 'token') AS token_rows,
       count(*) FILTER (WHERE list = 'collection') AS collection_rows
FROM ({_LISTS}) GROUP BY chain, contract_address
HAVING count(*) FILTER (WHERE list = 'token') > 0 AND count(*) FILTER (WHERE list = 'collection') > 0
"""


def _mode_sql(expr: str, name: str) -> str:
    return f"""{name}_mode AS (
  SELECT chain, address, v AS {name} FROM (
    SELECT chain, address, v, row_number() OVER (PARTITION BY chain, address ORDER BY n DESC, v ASC) AS r
    FROM (SELECT chain, address, {expr} AS v, count(*) AS n FROM t WHERE {expr} IS NOT NULL GROUP BY ALL))
  WHERE r = 1
)"""


TOKEN_METADATA_CLEAN_SQL = f"""
WITH t AS (
  SELECT chain, lower({_strip('contract_address')}) AS address, symbol, name, decimals
  FROM token_contracts WHERE contract_address IS NOT NULL
),
{_mode_sql("nfc_normalize(" + _strip("symbol") + ")", "symbol")},
{_mode_sql("nfc_normalize(" + _strip("name") + ")", "name")},
{_mode_sql("decimals", "decimals")},
variants AS (
  SELECT chain, address, count(DISTINCT (symbol, name, decimals)) AS variants FROM t GROUP BY chain, address
)
SELECT v.chain, v.address, s.symbol, n.name, d.decimals, v.variants
FROM variants v
LEFT JOIN symbol_mode s USING (chain, address)
LEFT JOIN name_mode n USING (chain, address)
LEFT JOIN decimals_mode d USING (chain, address)
"""

ADDRESS_CASE_VARIANTS_SQL = f"""
WITH spellings AS (
  SELECT chain, 'chain_transactions.from_address' AS source, from_address AS spelling FROM chain_transactions
  UNION ALL SELECT chain, 'chain_transactions.to_address', to_address FROM chain_transactions
  UNION ALL SELECT chain, 'chain_accounts.address', address FROM chain_accounts
  UNION ALL SELECT chain, 'token_contracts.contract_address', contract_address FROM token_contracts
  UNION ALL SELECT chain, 'nft_collections.contract_address', contract_address FROM nft_collections
),
variants AS (
  SELECT chain, source, spelling, lower({_strip('spelling')}) AS canonical, count(*) AS rows
  FROM spellings WHERE spelling IS NOT NULL AND spelling <> lower({_strip('spelling')})
  GROUP BY chain, source, spelling
)
SELECT v.chain, v.source, v.spelling, v.canonical, v.rows,
       EXISTS (SELECT 1 FROM chain_accounts a WHERE a.chain = v.chain AND a.address = v.canonical) AS canonical_known
FROM variants v
"""

UNKNOWN_RECIPIENTS_SQL = """
SELECT chain, to_address AS address, count(*) AS rows, count(DISTINCT transaction_hash) AS transactions,
       count(DISTINCT from_address) AS senders, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM chain_transactions t
WHERE __confirmed AND to_address IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chain_accounts a WHERE a.chain = t.chain AND a.address = t.to_address)
GROUP BY chain, to_address
"""

CONTRACT_FIRST_SEEN_SQL = """
WITH c AS (
  SELECT chain, address AS contract, min(created_timestamp) AS created_at
  FROM chain_accounts WHERE type = 'contract' GROUP BY chain, address
)
SELECT c.chain, c.contract, c.created_at, min(t."timestamp") AS first_seen, max(t."timestamp") AS last_seen,
       count(DISTINCT t.transaction_hash) AS transactions,
       count(*) FILTER (WHERE t."timestamp" < c.created_at) AS calls_before_created
FROM c JOIN chain_transactions t ON t.chain = c.chain AND t.to_address = c.contract
WHERE t.__confirmed
GROUP BY c.chain, c.contract, c.created_at
"""

MULTI_CHAIN_CONTRACTS_SQL = """
WITH r AS (SELECT DISTINCT chain, address FROM chain_accounts WHERE type = 'contract'),
m AS (
  SELECT address, list_sort(list(chain)) AS chains, CAST(count(*) AS INTEGER) AS n_chains
  FROM r GROUP BY address HAVING count(*) >= 2
),
a AS (
  SELECT r.address, count(DISTINCT (t.chain, t.transaction_hash)) AS transactions
  FROM r JOIN m USING (address)
  JOIN chain_transactions t ON t.chain = r.chain AND t.to_address = r.address
  WHERE t.__confirmed GROUP BY r.address
)
SELECT m.address, m.chains, m.n_chains, coalesce(a.transactions, 0) AS transactions FROM m LEFT JOIN a USING (address)
"""
