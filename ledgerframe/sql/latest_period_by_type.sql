WITH typed AS (
  SELECT split_part(file_name, '_', 1) AS statement, file_name, line_no, landed_at, period_raw, fy_end_raw, value_raw,
         metric_group, metric_name, CASE WHEN regexp_full_match(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,4}') THEN lpad(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 5, '0') ELSE regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS code, currency
  FROM statement_rows WHERE split_part(file_name, '_', 1) IN ('lrb', 'xjllb', 'zcfzb', 'zyzb')
)
SELECT code, statement, MAX(CASE WHEN regexp_full_match(period_raw, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime('20' || period_raw, '%Y-%m-%d') AS DATE) END) AS latest_period_end, CAST(COUNT(DISTINCT CASE WHEN regexp_full_match(period_raw, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime('20' || period_raw, '%Y-%m-%d') AS DATE) END) AS BIGINT) AS n_periods
FROM typed GROUP BY code, statement
