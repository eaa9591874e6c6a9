"""Expected-result SQL (DuckDB) for trend histories: the minute trend at a series of instants.

Every instant of the series is joined with the eligible calls of its two
windows and the trend is computed per instant, as independent check of the
tagged single-plan history.
"""

from chain_trends import CHAINS
from chain_trends.plans.trend_sql import chain_in, eligible_sql


def history_sql(step: str, first: str, last: str, minutes: int = 60) -> str:
    """Trend rows at every instant from ``first`` to ``last`` (SQL over ``lo``/``hi``) by ``step``."""
    n = f"INTERVAL {minutes} MINUTE"
    return f"""WITH span AS (
  SELECT timezone('UTC', min("timestamp")) AS lo, timezone('UTC', max("timestamp")) AS hi
  FROM chain_transactions WHERE chain IN {chain_in(CHAINS)}
),
instants AS (SELECT unnest(generate_series({first}, {last}, {step})) AS as_of FROM span),
{eligible_sql(CHAINS)},
tagged AS (
  SELECT i.as_of, c.*, CASE WHEN c.ts > i.as_of - {n} THEN 'current' ELSE 'previous' END AS side
  FROM calls c JOIN instants i
    ON c.ts > i.as_of - {n} - {n} AND c.ts <= i.as_of AND c.ts <> i.as_of - {n}
),
groups AS (
  SELECT as_of, side, chain, contract, created_at, count(DISTINCT transaction_hash) AS txns,
         count(DISTINCT from_address) AS active_accounts, CAST(sum(fee_wei) AS DOUBLE) / 1e18 AS gas_spend
  FROM tagged GROUP BY ALL HAVING count(DISTINCT from_address) > 5
),
repeated AS (SELECT as_of, side, chain, contract FROM groups GROUP BY ALL HAVING count(*) > 1),
joined AS (
  SELECT c.as_of, c.chain, c.contract, c.txns, c.active_accounts, c.gas_spend,
         p.txns AS txns_previous, p.active_accounts AS active_accounts_previous, p.gas_spend AS gas_spend_previous,
         100 * (c.active_accounts - p.active_accounts) / p.txns AS accounts_percentage_growth,
         100 * (c.txns - p.txns) / p.txns AS txns_percentage_growth,
         100 * (c.gas_spend - p.gas_spend) / p.txns AS gas_spend_percentage_growth
  FROM groups c JOIN groups p ON c.as_of = p.as_of AND c.chain = p.chain AND c.contract = p.contract
  WHERE c.side = 'current' AND p.side = 'previous'
),
ranked AS (
  SELECT timezone('UTC', as_of) AS as_of, chain, contract, txns, active_accounts, gas_spend, txns_previous,
         active_accounts_previous, gas_spend_previous, accounts_percentage_growth, txns_percentage_growth,
         gas_spend_percentage_growth,
         CAST(row_number() OVER (PARTITION BY as_of, chain ORDER BY accounts_percentage_growth DESC, contract ASC) AS INTEGER) AS rank
  FROM joined
  WHERE accounts_percentage_growth > 0
    AND CASE WHEN (SELECT count(*) FROM repeated) > 0 THEN error('repeated contract after the thresholds') ELSE true END
)"""


_HOURS = ("date_trunc('hour', lo) + CASE WHEN lo = date_trunc('hour', lo) THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END",
          "date_trunc('hour', hi)")
_MINUTES = ("date_trunc('minute', lo) + CASE WHEN lo = date_trunc('minute', lo) THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END",
            "date_trunc('minute', hi)")

TREND_BACKFILL_HOURLY_SQL = history_sql("INTERVAL 1 HOUR", *_HOURS) + "\nSELECT * FROM ranked"

STREAM_TREND_UPDATES_SQL = history_sql("INTERVAL 1 MINUTE", *_MINUTES) + "\nSELECT * FROM ranked"

TRENDING_STREAKS_SQL = history_sql("INTERVAL 1 HOUR", *_HOURS) + """,
islands AS (
  SELECT *, epoch(as_of) // 3600 - row_number() OVER (PARTITION BY chain, contract ORDER BY as_of) AS island FROM ranked
)
SELECT chain, contract, min(as_of) AS streak_start, max(as_of) AS streak_end, CAST(count(*) AS INTEGER) AS hours,
       min(rank) AS best_rank, max(accounts_percentage_growth) AS peak_growth
FROM islands GROUP BY chain, contract, island
"""

TREND_ENTRY_ALERTS_SQL = history_sql("INTERVAL 1 HOUR", *_HOURS) + f""",
first AS (SELECT timezone('UTC', {_HOURS[0]}) AS first FROM span)
SELECT r.as_of, r.chain, r.contract, r.rank, r.active_accounts, r.active_accounts_previous, r.accounts_percentage_growth
FROM ranked r, first f
WHERE r.as_of > f.first
  AND NOT EXISTS (SELECT 1 FROM ranked e WHERE e.chain = r.chain AND e.contract = r.contract AND e.as_of = r.as_of - INTERVAL 1 HOUR)
"""
