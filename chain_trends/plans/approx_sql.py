"""Expected-result SQL (DuckDB) for the approximate jobs whose answers are exact."""

HEAVY_HITTER_RECIPIENTS_SQL = """
WITH c AS (
  SELECT chain, CAST(timezone('UTC', "timestamp") AS DATE) AS day, to_address AS address, count(*) AS rows_approx
  FROM chain_transactions WHERE __confirmed AND to_address IS NOT NULL GROUP BY ALL
),
n AS (SELECT chain, day, sum(rows_approx) AS n FROM c GROUP BY ALL)
SELECT c.chain, c.day, c.address, c.rows_approx, c.rows_approx / n.n AS share
FROM c JOIN n USING (chain, day) WHERE c.rows_approx > 0.01 * n.n
"""
"""Heavy hitters are counted exactly, which is one of the answers the approximate definition allows."""
