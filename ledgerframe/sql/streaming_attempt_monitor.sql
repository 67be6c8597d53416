SELECT time_bucket(INTERVAL 1 HOUR, started_at) AS window_start, COALESCE(outcome, 'unknown') AS outcome,
       CAST(COUNT(DISTINCT attempt_id) AS BIGINT) AS n_attempts
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY attempt_id) AS _c FROM attempts) WHERE _c = 1)
GROUP BY 1, 2
