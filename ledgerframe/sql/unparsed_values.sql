SELECT DISTINCT file_name, line_no, split_part(file_name, '_', 1) AS statement, value_raw,
  CASE WHEN regexp_replace(value_raw, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('--', 'N/A') THEN 'marker' WHEN contains(value_raw, '%') THEN 'percent'
       WHEN contains(value_raw, ',') THEN 'separator' ELSE 'other' END AS reason
FROM statement_rows WHERE split_part(file_name, '_', 1) IN ('lrb', 'xjllb', 'zcfzb', 'zyzb') AND value_raw IS NOT NULL AND NOT regexp_full_match(regexp_replace(regexp_replace(value_raw, '[\x{4E00}-\x{9FFF}]', '', 'g'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
