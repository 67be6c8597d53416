SELECT CAST(rank AS INTEGER) AS rank, code, approx_rows, approx_rows / total AS share FROM (
  SELECT code, CAST(COUNT(*) AS DOUBLE) AS approx_rows,
         row_number() OVER (ORDER BY COUNT(*) DESC, code ASC NULLS LAST) AS rank,
         (SELECT CAST(COUNT(*) AS DOUBLE) FROM statement_rows) AS total
  FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,4}') THEN lpad(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 5, '0') ELSE regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS code FROM statement_rows) GROUP BY code
) WHERE rank <= 20
