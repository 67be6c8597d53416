WITH uniq AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY attempt_id) AS _c FROM attempts) WHERE _c = 1
)
SELECT proxy, CAST(COUNT(*) AS BIGINT) AS n_attempts, CAST(COUNT(*) FILTER (WHERE outcome = 'error') AS BIGINT) AS n_error,
  CAST(COUNT(*) FILTER (WHERE outcome IN ('ok', 'Fund page', 'Page not found')) AS BIGINT) AS n_loaded,
  CAST(COUNT(*) FILTER (WHERE outcome IS NULL) AS BIGINT) AS n_unknown,
  CASE WHEN COUNT(*) FILTER (WHERE outcome IN ('error', 'ok', 'Fund page', 'Page not found')) > 0
       THEN COUNT(*) FILTER (WHERE outcome = 'error') / COUNT(*) FILTER (WHERE outcome IN ('error', 'ok', 'Fund page', 'Page not found')) END AS error_rate,
  MIN(started_at) AS first_used, MAX(started_at) AS last_used
FROM uniq GROUP BY proxy
