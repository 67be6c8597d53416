SELECT split_part(file_name, '_', 1) AS statement, regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') AS unit, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS BIGINT) AS n_parsed,
       COALESCE(regexp_replace(value_raw, '[^\x{4E00}-\x{9FFF}]', '', 'g') IN ('万亿', '亿', '万'), false) AS scaled
FROM statement_rows WHERE split_part(file_name, '_', 1) IN ('lrb', 'xjllb', 'zcfzb', 'zyzb') GROUP BY 1, 2
