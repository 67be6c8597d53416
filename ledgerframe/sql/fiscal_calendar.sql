WITH lrb AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,4}') THEN lpad(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 5, '0') ELSE regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS code, CASE WHEN regexp_full_match(period_raw, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime('20' || period_raw, '%Y-%m-%d') AS DATE) END AS period_end, TRY_CAST(split_part(fy_end_raw, '-', 1) AS INTEGER) AS fy_end_month
  FROM statement_rows WHERE split_part(file_name, '_', 1) = 'lrb'
)
SELECT code, MAX(MAX(period_end)) OVER (PARTITION BY code) AS latest_period_end, fy_end_month
FROM lrb GROUP BY code, fy_end_month
