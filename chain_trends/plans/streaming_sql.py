"""Expected-result SQL (DuckDB) for the streaming jobs: what each final table must equal."""

from chain_trends.plans.feed_sql import TRANSACTIONS_LATEST_SQL
from chain_trends.plans.trend_sql import FEE_SQL

TRANSACTIONS_STREAM_INGEST_SQL = TRANSACTIONS_LATEST_SQL

STREAM_LATE_QUARANTINE_SQL = """
WITH i AS (SELECT ingested_at, max("timestamp") AS m FROM chain_transactions GROUP BY ingested_at),
w AS (
  SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 10 MINUTE AS watermark
  FROM i
)
SELECT t.chain, t.transaction_hash, t."timestamp", t.ingested_at, w.watermark
FROM chain_transactions t JOIN w USING (ingested_at) WHERE t."timestamp" < w.watermark
"""

STREAM_MINUTE_ACTIVITY_SQL = f"""
SELECT chain, to_address AS contract, timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute,
       count(DISTINCT transaction_hash) AS transactions, count(*) AS rows, CAST(sum({FEE_SQL}) AS DOUBLE) AS gas_spend
FROM chain_transactions WHERE __confirmed AND to_address IS NOT NULL GROUP BY ALL
"""

STREAM_SENDER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT chain, from_address AS sender, "timestamp", transaction_hash, to_address FROM chain_transactions WHERE __confirmed),
times AS (SELECT DISTINCT chain, sender, "timestamp" FROM e),
flagged AS (
  SELECT *, coalesce(epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000, true) AS new
  FROM times WINDOW w AS (PARTITION BY chain, sender ORDER BY "timestamp")
),
starts AS (
  SELECT chain, sender, "timestamp",
         max(CASE WHEN new THEN "timestamp" END) OVER (PARTITION BY chain, sender ORDER BY "timestamp"
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM flagged
)
SELECT e.chain, e.sender, s.session_start, max(e."timestamp") AS session_end,
       count(DISTINCT e.transaction_hash) AS transactions, count(DISTINCT e.to_address) AS contracts
FROM e JOIN starts s USING (chain, sender, "timestamp")
GROUP BY e.chain, e.sender, s.session_start
"""
