WITH n AS (SELECT file_name, line_no, landed_at, period_raw, fy_end_raw, value_raw, metric_group, metric_name,
                  CASE WHEN regexp_full_match(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,4}') THEN lpad(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 5, '0') ELSE regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS code, currency FROM statement_rows),
g AS (SELECT file_name, COUNT(*) AS c FROM n GROUP BY file_name, landed_at, period_raw, fy_end_raw, value_raw, metric_group, metric_name, code, currency)
SELECT g.file_name, CAST(SUM(c) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_distinct,
       CAST(SUM(c) - COUNT(*) AS BIGINT) AS n_repeated,
       (SELECT CAST(COUNT(DISTINCT line_no) AS BIGINT) FROM n WHERE n.file_name = g.file_name) AS n_lines
FROM g GROUP BY g.file_name
