WITH counted AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, code ORDER BY attempt_no, attempt_id) AS nth
  FROM (SELECT DISTINCT batch_id, code, attempt_id, attempt_no, outcome, started_at FROM attempts WHERE outcome IS NOT NULL)
),
deciding AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, code ORDER BY nth) AS first
  FROM counted WHERE nth <= 5 AND (outcome <> 'error' OR nth = 5)
)
SELECT batch_id, code, CASE outcome WHEN 'error' THEN 'Exceeded maximum retry attempts' ELSE outcome END AS outcome,
       attempt_no AS decided_at, started_at AS settled_at
FROM deciding WHERE first = 1
