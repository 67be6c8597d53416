WITH typed AS (
  SELECT split_part(file_name, '_', 1) AS statement, file_name, line_no, landed_at, period_raw, fy_end_raw, value_raw,
         metric_group, metric_name, CASE WHEN regexp_full_match(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,4}') THEN lpad(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 5, '0') ELSE regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS code, currency
  FROM statement_rows WHERE split_part(file_name, '_', 1) IN ('lrb', 'xjllb', 'zcfzb', 'zyzb')
),
dedup AS (
  SELECT statement, file_name, MIN(line_no) AS line_no, landed_at, period_raw, fy_end_raw, value_raw,
         metric_group, metric_name, code, currency
  FROM typed
  GROUP BY statement, file_name, landed_at, period_raw, fy_end_raw, value_raw, metric_group, metric_name, code, currency
),
morder AS (
  SELECT file_name, metric_group, metric_name,
         CAST(row_number() OVER (PARTITION BY file_name ORDER BY first_line) - 1 AS INTEGER) AS order_index
  FROM (SELECT file_name, metric_group, metric_name, MIN(line_no) AS first_line
        FROM statement_rows WHERE split_part(file_name, '_', 1) IN ('lrb', 'xjllb', 'zcfzb', 'zyzb') GROUP BY file_name, metric_group, metric_name)
),
clean AS (
  SELECT d.statement, d.file_name, d.line_no, d.landed_at, d.code, CASE WHEN regexp_full_match(d.period_raw, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime('20' || d.period_raw, '%Y-%m-%d') AS DATE) END AS period_end,
         CAST(month(CASE WHEN regexp_full_match(d.period_raw, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime('20' || d.period_raw, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS period_month, TRY_CAST(split_part(d.fy_end_raw, '-', 1) AS INTEGER) AS fy_end_month,
         d.metric_group, d.metric_name, d.value_raw, regexp_replace(d.value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') AS unit, CASE WHEN isinf(((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(d.value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(d.value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(d.value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END)) OR isnan(((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(d.value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(d.value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(d.value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END)) THEN NULL ELSE ((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(d.value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(d.value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(d.value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END) END AS value,
         d.currency, o.order_index
  FROM dedup d LEFT JOIN morder o
    ON d.file_name = o.file_name AND d.metric_name = o.metric_name
   AND d.metric_group IS NOT DISTINCT FROM o.metric_group
)
SELECT statement, file_name, line_no, code, period_end, period_month, fy_end_month,
       CASE WHEN period_month = fy_end_month THEN 1 ELSE 0 END AS is_annual,
       metric_group, metric_name, value_raw, unit, value, currency, order_index
FROM clean
