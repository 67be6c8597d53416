SELECT file_name,
  CAST(COUNT(*) FILTER (WHERE f = 'null') AS BIGINT) AS n_null, CAST(COUNT(*) FILTER (WHERE f = 'spaced') AS BIGINT) AS n_spaced,
  CAST(COUNT(*) FILTER (WHERE f = 'padded') AS BIGINT) AS n_padded, CAST(COUNT(*) FILTER (WHERE f = 'short') AS BIGINT) AS n_short,
  CAST(COUNT(*) FILTER (WHERE f = 'long') AS BIGINT) AS n_long, CAST(COUNT(*) FILTER (WHERE f = 'other') AS BIGINT) AS n_other
FROM (SELECT file_name, CASE WHEN code IS NULL THEN 'null'
    WHEN regexp_matches(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN 'spaced'
    WHEN regexp_full_match(code, '[0-9]{5}') THEN 'padded' WHEN regexp_full_match(code, '[0-9]{1,4}') THEN 'short'
    WHEN regexp_full_match(code, '[0-9]{6,}') THEN 'long' ELSE 'other' END AS f FROM statement_rows)
GROUP BY file_name
