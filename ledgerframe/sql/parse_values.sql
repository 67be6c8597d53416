SELECT value_raw, regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') AS unit, CASE WHEN isinf(((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END)) OR isnan(((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END)) THEN NULL ELSE ((CASE WHEN regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) * CASE regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') WHEN '万亿' THEN 1e12 WHEN '亿' THEN 1e8 WHEN '万' THEN 1e4 ELSE 1.0 END) END AS value, n_rows
FROM (SELECT value_raw, CAST(COUNT(*) AS BIGINT) AS n_rows FROM statement_rows WHERE value_raw IS NOT NULL GROUP BY value_raw)
