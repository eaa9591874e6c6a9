"""Expected-result SQL (DuckDB) for the saved-payload jobs."""

_USABLE = """
SELECT * FROM api_responses
WHERE status_code = 200 AND coalesce(json_valid(body), false)
  AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results'), 'NULL') = 'ARRAY'
"""

PAYLOAD_QUARANTINE_SQL = """
SELECT response_id, fetch_id, side, reason FROM (
  SELECT response_id, fetch_id, side,
    CASE WHEN status_code <> 200 THEN 'status'
         WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.results'), 'NULL') <> 'ARRAY' THEN 'no_results'
    END AS reason
  FROM api_responses
) WHERE reason IS NOT NULL
"""

NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _number(key: str) -> str:
    return f"CASE WHEN json_type(el, '$.{key}') IN {NUMBER_TYPES} THEN CAST(json_extract(el, '$.{key}') AS DOUBLE) END"


def _whole(key: str) -> str:
    x = _number(key)
    return f"CASE WHEN ({x}) = floor({x}) THEN CAST({x} AS BIGINT) END"


def _measure(name: str, whole: bool) -> str:
    read = _whole if whole else _number
    return f"CASE WHEN side = 'previous' THEN {read(name + '_previous')} ELSE {read(name)} END"


PAYLOAD_RESULTS_SQL = f"""
WITH u AS ({_USABLE}),
idx AS (
  SELECT response_id, fetch_id, chain, window_minutes, side, body,
         unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i
  FROM u
),
e AS (SELECT *, json_extract(body, '$.results[' || i || ']') AS el FROM idx)
SELECT response_id, fetch_id, chain, window_minutes, side, CAST(i AS INTEGER) AS position,
       CASE WHEN json_type(el, '$.contract') = 'VARCHAR' THEN json_extract_string(el, '$.contract') END AS contract,
       {_measure('txns', True)} AS txns,
       {_measure('active_accounts', True)} AS active_accounts,
       {_measure('gas_spend', False)} AS gas_spend,
       TRY_CAST(CASE WHEN json_type(el, '$.created_at') = 'VARCHAR' THEN json_extract_string(el, '$.created_at') END
                AS TIMESTAMPTZ) AS created_at
FROM e
"""

PAYLOAD_TREND_SQL = f"""
WITH r AS ({PAYLOAD_RESULTS_SQL}),
k AS (SELECT * FROM r WHERE active_accounts > 5 AND contract IS NOT NULL),
failed AS (SELECT DISTINCT fetch_id FROM (SELECT fetch_id FROM k GROUP BY fetch_id, side, contract HAVING count(*) > 1)),
c AS (SELECT * FROM k WHERE side = 'current'),
p AS (SELECT * FROM k WHERE side = 'previous'),
j AS (
  SELECT c.fetch_id, c.chain, c.window_minutes, c.contract, c.txns, c.active_accounts, c.gas_spend,
         c.created_at AS created_at_x, p.txns AS txns_previous, p.active_accounts AS active_accounts_previous,
         p.gas_spend AS gas_spend_previous, p.created_at AS created_at_y,
         100 * (c.active_accounts - p.active_accounts) / NULLIF(p.txns, 0) AS accounts_percentage_growth,
         100 * (c.txns - p.txns) / NULLIF(p.txns, 0) AS txns_percentage_growth,
         100 * (c.gas_spend - p.gas_spend) / NULLIF(p.txns, 0) AS gas_spend_percentage_growth
  FROM c JOIN p ON c.fetch_id = p.fetch_id AND c.contract = p.contract
  WHERE c.fetch_id NOT IN (SELECT fetch_id FROM failed)
)
SELECT *, CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY accounts_percentage_growth DESC, contract ASC) AS INTEGER) AS rank
FROM j WHERE accounts_percentage_growth > 0
"""

PAYLOAD_ENTRY_AUDIT_SQL = f"""
WITH u AS ({_USABLE}),
r AS ({PAYLOAD_RESULTS_SQL}),
a AS (
  SELECT response_id, count(*) AS entries,
         count(*) FILTER (WHERE txns IS NULL OR active_accounts IS NULL OR gas_spend IS NULL) AS null_measure,
         count(*) FILTER (WHERE created_at IS NULL) AS no_created_at,
         count(*) FILTER (WHERE regexp_matches(substr(contract, 3), '[A-Z]')) AS non_lower
  FROM r GROUP BY response_id
),
rep AS (
  SELECT response_id, count(*) AS repeated_contracts FROM (
    SELECT response_id, contract FROM r WHERE contract IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
  GROUP BY response_id
)
SELECT u.response_id, u.fetch_id, u.side, coalesce(a.entries, 0) AS entries, coalesce(a.null_measure, 0) AS null_measure,
       coalesce(a.no_created_at, 0) AS no_created_at, coalesce(rep.repeated_contracts, 0) AS repeated_contracts,
       coalesce(a.non_lower, 0) AS non_lower
FROM u LEFT JOIN a USING (response_id) LEFT JOIN rep USING (response_id)
"""

FETCH_WINDOW_SKEW_SQL = """
WITH f AS (
  SELECT fetch_id, max(chain) FILTER (WHERE side = 'current') AS chain,
         max(window_minutes) FILTER (WHERE side = 'current') AS window_minutes,
         max(received_at) FILTER (WHERE side = 'current') AS current_at,
         max(received_at) FILTER (WHERE side = 'previous') AS previous_at
  FROM api_responses GROUP BY fetch_id
)
SELECT fetch_id, chain, window_minutes,
       CAST(floor((epoch_us(previous_at) - epoch_us(current_at)) / 1000000) AS BIGINT) AS skew_seconds,
       CASE WHEN epoch_us(previous_at) >= epoch_us(current_at)
            THEN floor((epoch_us(previous_at) - epoch_us(current_at)) / 1000000) / (60 * window_minutes) END AS overlap_share
FROM f WHERE current_at IS NOT NULL AND previous_at IS NOT NULL
"""
