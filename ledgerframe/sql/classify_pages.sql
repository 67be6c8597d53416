SELECT capture_id, code,
  CASE WHEN contains(html, '基金概况') AND contains(html, '基金代码') THEN 'Fund page'
       WHEN regexp_matches(html, '(?i:class)\s*=\s*(?:"(?:[^"]*\s)?empty(?:\s[^"]*)?"|''(?:[^'']*\s)?empty(?:\s[^'']*)?'')') THEN 'Page not found'
       ELSE 'usable' END AS status
FROM captures
