WITH per_file AS (
  SELECT file_name, MIN(landed_at) AS landed_at, CAST(COUNT(*) AS BIGINT) AS n_rows
  FROM statement_rows GROUP BY file_name
),
stamped AS (
  SELECT *, try_strptime(NULLIF(regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.csv$', 1), ''), '%Y%m%d_%H%M%S') AS stamped_at
  FROM per_file
)
SELECT file_name, split_part(file_name, '_', 1) AS statement, stamped_at, landed_at,
       (epoch_us(landed_at) - epoch_us(stamped_at)) / 86400000000.0 AS lag_days, n_rows
FROM stamped
WHERE (epoch_us(landed_at) - epoch_us(stamped_at)) / 86400000000.0 > 7
