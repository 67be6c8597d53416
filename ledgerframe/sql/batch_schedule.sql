WITH RECURSIVE n AS (
  SELECT list_pos, CASE WHEN regexp_full_match(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{1,4}') THEN lpad(regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 5, '0') ELSE regexp_replace(code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS code, row_number() OVER (ORDER BY list_pos) AS r FROM listings
),
tot AS (SELECT COUNT(*) AS total FROM n),
firstr AS (SELECT code, MIN(r) AS fr FROM n WHERE code IS NOT NULL GROUP BY code),
start AS (SELECT f.fr AS s FROM firstr f WHERE f.code = (SELECT code FROM n WHERE code IS NOT NULL ORDER BY list_pos LIMIT 1)),
walk(k, s, seen) AS (
  SELECT 1, s, [s] FROM start
  UNION ALL
  SELECT w.k + 1, f.fr, list_append(w.seen, f.fr)
  FROM walk w, tot
  JOIN n ON n.r = least(w.s + 200, tot.total)
  JOIN firstr f ON f.code = n.code
  WHERE w.s < tot.total AND NOT list_contains(w.seen, f.fr)
)
SELECT CAST(w.k AS INTEGER) AS batch_no, CAST(n.r - w.s AS INTEGER) AS rank, n.list_pos, n.code
FROM walk w, tot JOIN n ON n.r > w.s AND n.r <= least(w.s + 200, tot.total)
