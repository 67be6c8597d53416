WITH uniq AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY attempt_id) AS _c FROM attempts) WHERE _c = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, code ORDER BY (outcome IS NULL), attempt_no, attempt_id) AS rn
  FROM uniq
),
outcomes AS (
  SELECT batch_id, code,
    CASE WHEN d_rn IS NOT NULL THEN d_outcome WHEN x_no IS NOT NULL THEN 'Exceeded maximum retry attempts' ELSE 'pending' END AS outcome,
    CAST(COALESCE(d_no, x_no) AS INTEGER) AS decided_at,
    CAST(n_attempts AS BIGINT) AS n_attempts,
    COALESCE(d_started, x_started) AS decided_started
  FROM (
    SELECT batch_id, code,
      MIN(CASE WHEN outcome IS NOT NULL AND rn <= 5 AND outcome <> 'error' THEN rn END) AS d_rn,
      arg_min(CASE WHEN outcome IS NOT NULL AND rn <= 5 AND outcome <> 'error' THEN outcome END,
              CASE WHEN outcome IS NOT NULL AND rn <= 5 AND outcome <> 'error' THEN rn END) AS d_outcome,
      arg_min(CASE WHEN outcome IS NOT NULL AND rn <= 5 AND outcome <> 'error' THEN attempt_no END,
              CASE WHEN outcome IS NOT NULL AND rn <= 5 AND outcome <> 'error' THEN rn END) AS d_no,
      arg_min(CASE WHEN outcome IS NOT NULL AND rn <= 5 AND outcome <> 'error' THEN started_at END,
              CASE WHEN outcome IS NOT NULL AND rn <= 5 AND outcome <> 'error' THEN rn END) AS d_started,
      MAX(CASE WHEN outcome = 'error' AND rn = 5 THEN attempt_no END) AS x_no,
      MAX(CASE WHEN outcome = 'error' AND rn = 5 THEN started_at END) AS x_started,
      COUNT(outcome) AS n_attempts
    FROM ranked GROUP BY batch_id, code
  )
)
SELECT batch_id, code, outcome, decided_at, n_attempts FROM outcomes
