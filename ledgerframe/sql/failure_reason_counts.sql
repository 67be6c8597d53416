WITH log AS (
  SELECT line_id AS seq, regexp_replace(substr(line, 1, instr(line, ':') - 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS code,
         regexp_replace(substr(line, instr(line, ':') + 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS reason
  FROM failure_lines WHERE instr(line, ':') > 0
),
last AS (SELECT code, arg_max(reason, seq) AS reason FROM log GROUP BY code)
SELECT l.reason, CAST(COUNT(*) AS BIGINT) AS n_lines, CAST(COUNT(DISTINCT l.code) AS BIGINT) AS n_codes,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM last WHERE last.reason = l.reason) AS n_last
FROM log l GROUP BY l.reason
