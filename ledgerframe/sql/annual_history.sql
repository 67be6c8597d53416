WITH typed AS (
  SELECT split_part(file_name, '_', 1) AS statement, file_name, line_no, landed_at, period_raw, fy_end_raw, value_raw,
         metric_group, metric_name, CASE WHEN regexp_full_match(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,4}') THEN lpad(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 5, '0') ELSE regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS code, currency
  FROM statement_rows WHERE split_part(file_name, '_', 1) IN ('lrb', 'xjllb', 'zcfzb', 'zyzb')
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(period_raw, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime('20' || period_raw, '%Y-%m-%d') AS DATE) END AS period_end, TRY_CAST(split_part(fy_end_raw, '-', 1) AS INTEGER) AS fy_end_month FROM typed WHERE code IS NOT NULL
),
lrb_months AS (
  SELECT DISTINCT code, fy_end_month FROM parsed WHERE statement = 'lrb' AND fy_end_month IS NOT NULL
),
annual AS (
  SELECT p.*, CASE
      WHEN p.statement <> 'zyzb' THEN COALESCE(month(p.period_end) = p.fy_end_month, false)
      ELSE EXISTS (SELECT 1 FROM lrb_months m WHERE m.code = p.code AND m.fy_end_month = month(p.period_end))
    END AS is_annual_row
  FROM parsed p
),
history AS (
  SELECT code, statement, metric_group, metric_name, period_end, CAST(year(period_end) AS INTEGER) AS fiscal_year,
         arg_max_null(CASE WHEN isinf(((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END)) OR isnan(((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END)) THEN NULL ELSE ((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END) END, struct_pack(l := landed_at, f := file_name, n := line_no)) AS value,
         CAST(COUNT(DISTINCT CASE WHEN isinf(((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END)) OR isnan(((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END)) THEN NULL ELSE ((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END) END) AS BIGINT) AS n_values
  FROM annual WHERE is_annual_row AND period_end IS NOT NULL
  GROUP BY code, statement, metric_group, metric_name, period_end
)
SELECT * FROM history
