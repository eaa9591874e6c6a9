"""Expected-result SQL (DuckDB) for the feed jobs."""

TRANSACTIONS_VALIDATE_SQL = """
SELECT *,
  CASE
    WHEN chain IS NULL OR chain NOT IN ('ethereum', 'polygon', 'arbitrum', 'optimism', 'base') THEN 'chain'
    WHEN NOT coalesce(regexp_full_match(transaction_hash, '0x[0-9a-f]{64}'), false) THEN 'hash'
    WHEN NOT coalesce(regexp_full_match(from_address, '0x[0-9a-fA-F]{40}'), false) THEN 'sender'
    WHEN to_address IS NOT NULL AND NOT regexp_full_match(to_address, '0x[0-9a-fA-F]{40}') THEN 'recipient'
    WHEN gas_used < 0 OR gas_price < 0 THEN 'gas'
    WHEN ingested_at < "timestamp" THEN 'ingested'
    WHEN regexp_matches(substr(from_address, 3), '[A-F]') OR coalesce(regexp_matches(substr(to_address, 3), '[A-F]'), false) THEN 'case'
  END AS problem
FROM chain_transactions
"""

_RANKED = """
SELECT *,
  CASE WHEN __confirmed THEN 2 WHEN NOT __confirmed THEN 1 ELSE 0 END AS status_rank,
  count(*) OVER (PARTITION BY chain, transaction_hash) AS deliveries,
  row_number() OVER (PARTITION BY chain, transaction_hash
                     ORDER BY ingested_at DESC,
                              CASE WHEN __confirmed THEN 2 WHEN NOT __confirmed THEN 1 ELSE 0 END DESC,
                              gas_used IS NOT NULL DESC, block_number DESC NULLS LAST,
                              from_address DESC NULLS LAST, to_address DESC NULLS LAST, gas_used DESC NULLS LAST,
                              gas_price DESC NULLS LAST, "timestamp" DESC NULLS LAST) AS pick
FROM chain_transactions
"""

TRANSACTIONS_LATEST_SQL = f"""
SELECT chain, transaction_hash, block_number, from_address, to_address, gas_used, gas_price, "timestamp",
       __confirmed, ingested_at, deliveries
FROM ({_RANKED}) WHERE pick = 1
"""

LATE_TRANSACTIONS_SQL = """
SELECT chain, transaction_hash, "timestamp", ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS delay_seconds
FROM chain_transactions
WHERE epoch_us(ingested_at) - epoch_us("timestamp") > 600000000
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT chain, transaction_hash, count(*) AS rows,
       count(DISTINCT (chain, transaction_hash, block_number, from_address, to_address, gas_used, gas_price,
                       "timestamp", __confirmed, ingested_at)) AS distinct_rows,
       count(*) - count(DISTINCT (chain, transaction_hash, block_number, from_address, to_address, gas_used,
                                  gas_price, "timestamp", __confirmed, ingested_at)) AS exact_repeats,
       count(*) FILTER (WHERE __confirmed) AS confirmed_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM chain_transactions GROUP BY chain, transaction_hash HAVING count(*) > 1
"""

STATUS_CHANGES_SQL = f"""
WITH keyed AS (
  SELECT chain, transaction_hash
  FROM chain_transactions GROUP BY chain, transaction_hash
  HAVING count(DISTINCT __confirmed) + max(CASE WHEN __confirmed IS NULL THEN 1 ELSE 0 END) >= 2
),
first AS (
  SELECT chain, transaction_hash, __confirmed AS first_status, ingested_at AS first_ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY chain, transaction_hash ORDER BY ingested_at ASC,
           CASE WHEN __confirmed THEN 0 WHEN NOT __confirmed THEN 1 ELSE 2 END ASC) AS pick
    FROM chain_transactions) WHERE pick = 1
),
final AS (SELECT chain, transaction_hash, __confirmed AS final_status, ingested_at AS final_ingested_at FROM ({_RANKED}) WHERE pick = 1)
SELECT chain, transaction_hash, first_status, final_status, first_ingested_at, final_ingested_at
FROM keyed JOIN first USING (chain, transaction_hash) JOIN final USING (chain, transaction_hash)
"""
