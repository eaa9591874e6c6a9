"""Expected-result SQL (DuckDB) for the request-log jobs.

The cache replay is written as a recursive query: per key, each entry's
successor is the first request at or after the entry's time plus 23 hours.
"""

_DISTINCT = "SELECT DISTINCT ON (request_id) * FROM api_requests"

_CLASSIFIED = f"""
SELECT *,
  CASE
    WHEN regexp_full_match(path, '/(ethereum|polygon|arbitrum)/[^/]+') THEN
      CASE WHEN NOT regexp_full_match(split_part(path, '/', 3), '[+-]?[0-9]+') THEN 'error'
           WHEN TRY_CAST(split_part(path, '/', 3) AS DECIMAL(38,0)) >= 120 THEN 'too_long'
           WHEN TRY_CAST(split_part(path, '/', 3) AS DECIMAL(38,0)) IS NOT NULL THEN 'trend'
           WHEN starts_with(split_part(path, '/', 3), '-') THEN 'trend'
           ELSE 'too_long' END
    WHEN regexp_full_match(path, '/(ethereum|polygon|arbitrum|optimism|base)_tc/[^/]+') THEN
      CASE WHEN split_part(path, '/', 3) IN ('day', 'week', 'month') THEN 'report' ELSE 'error' END
    ELSE 'not_found'
  END AS outcome,
  CASE
    WHEN regexp_full_match(path, '/(ethereum|polygon|arbitrum)/[^/]+') THEN split_part(path, '/', 2)
    WHEN regexp_full_match(path, '/(ethereum|polygon|arbitrum|optimism|base)_tc/[^/]+') THEN regexp_extract(path, '^/([a-z]+)_tc/', 1)
  END AS chain,
  CASE WHEN regexp_full_match(path, '/(ethereum|polygon|arbitrum)/[+-]?[0-9]+')
       THEN TRY_CAST(split_part(path, '/', 3) AS BIGINT) END AS window_minutes,
  CASE WHEN regexp_full_match(path, '/(ethereum|polygon|arbitrum|optimism|base)_tc/(day|week|month)')
       THEN split_part(path, '/', 3) END AS period
FROM ({_DISTINCT})
"""

REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, requested_at, outcome, chain, window_minutes, period FROM ({_CLASSIFIED})
"""

ROUTE_TRAFFIC_HOURLY_SQL = f"""
SELECT path, timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS hour, count(*) AS requests,
       count(DISTINCT client_id) AS clients, count(*) FILTER (WHERE query_string <> '') AS with_arguments
FROM ({_DISTINCT}) GROUP BY ALL
"""

_DECODE = "url_decode(replace({}, '+', ' '))"
_PAIRS = (
    "list_transform(list_filter(string_split(query_string, '&'), lambda x: x <> ''), lambda x: {"
    f"'name': {_DECODE.format('split_part(x, ' + chr(39) + '=' + chr(39) + ', 1)')}, "
    "'value': CASE WHEN strpos(x, '=') > 0 THEN "
    f"{_DECODE.format('substr(x, strpos(x, ' + chr(39) + '=' + chr(39) + ') + 1)')} ELSE '' END}})"
)

_REPLAY = f"""
WITH RECURSIVE
cls AS ({_CLASSIFIED}),
cached AS (
  SELECT request_id, requested_at, path || '?' ||
         CAST(list_sort(list_filter(pairs, lambda x, i: list_position(list_transform(pairs, lambda y: y.name), x.name) = i)) AS VARCHAR) AS key
  FROM (SELECT *, {_PAIRS} AS pairs FROM cls WHERE outcome IN ('trend', 'too_long', 'report'))
),
entries(key, c) AS (
  SELECT key, min(requested_at) FROM cached GROUP BY key
  UNION ALL
  SELECT e.key, (SELECT min(r.requested_at) FROM cached r WHERE r.key = e.key AND r.requested_at >= e.c + INTERVAL 82800 SECOND)
  FROM entries e WHERE e.c IS NOT NULL
),
misses AS (
  SELECT e.key, e.c, min(r.request_id) AS miss_id
  FROM entries e JOIN cached r ON r.key = e.key AND r.requested_at = e.c GROUP BY e.key, e.c
),
served AS (
  SELECT r.request_id, m.c AS computed_at, r.request_id <> m.miss_id AS hit
  FROM cached r JOIN misses m ON m.key = r.key AND m.c <= r.requested_at AND r.requested_at < m.c + INTERVAL 82800 SECOND
),
replay AS (
  SELECT c.request_id, c.requested_at, c.path, c.outcome, coalesce(s.hit, false) AS hit, s.computed_at
  FROM cls c LEFT JOIN served s USING (request_id)
)"""

REQUEST_CACHE_REPLAY_SQL = _REPLAY + """
SELECT request_id, requested_at, path, hit, computed_at FROM replay
"""

SNAPSHOT_STALENESS_SQL = _REPLAY + """
SELECT path, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE hit) AS hits,
       max(CAST(floor((epoch_us(requested_at) - epoch_us(computed_at)) / 1000000) AS BIGINT)) AS max_age_seconds,
       avg(CAST(floor((epoch_us(requested_at) - epoch_us(computed_at)) / 1000000) AS BIGINT)) AS mean_age_seconds
FROM replay WHERE computed_at IS NOT NULL GROUP BY ALL
"""

BACKEND_QUERY_LOAD_SQL = _REPLAY + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE NOT hit AND computed_at IS NOT NULL) AS misses,
       CAST(sum(CASE WHEN NOT hit AND computed_at IS NOT NULL AND outcome = 'trend' THEN 2
                     WHEN NOT hit AND computed_at IS NOT NULL AND outcome = 'report' THEN 1 ELSE 0 END) AS BIGINT) AS remote_queries
FROM replay GROUP BY ALL
"""
