WITH typed AS (
  SELECT split_part(file_name, '_', 1) AS statement, file_name, line_no, landed_at, period_raw, fy_end_raw, value_raw,
         metric_group, metric_name, CASE WHEN regexp_full_match(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,4}') THEN lpad(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 5, '0') ELSE regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS code, currency
  FROM statement_rows WHERE split_part(file_name, '_', 1) IN ('lrb', 'xjllb', 'zcfzb', 'zyzb')
),
per_file AS (
  SELECT code, statement, file_name, MIN(landed_at) AS landed_at,
         list_sort(list_distinct(list(currency) FILTER (WHERE currency IS NOT NULL))) AS currencies
  FROM typed WHERE code IS NOT NULL GROUP BY code, statement, file_name
  HAVING COUNT(currency) > 0
),
seq AS (
  SELECT *, LAG(currencies) OVER (PARTITION BY code, statement ORDER BY landed_at, file_name) AS previous_currencies
  FROM per_file
)
SELECT code, statement, file_name, landed_at, currencies, previous_currencies
FROM seq WHERE previous_currencies IS NOT NULL AND currencies <> previous_currencies
