SELECT period_raw, fy_end_raw, CASE WHEN regexp_full_match(period_raw, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime('20' || period_raw, '%Y-%m-%d') AS DATE) END AS period_end, CAST(month(CASE WHEN regexp_full_match(period_raw, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime('20' || period_raw, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS period_month,
       TRY_CAST(split_part(fy_end_raw, '-', 1) AS INTEGER) AS fy_end_month,
       CASE WHEN month(CASE WHEN regexp_full_match(period_raw, '[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime('20' || period_raw, '%Y-%m-%d') AS DATE) END) = TRY_CAST(split_part(fy_end_raw, '-', 1) AS INTEGER) THEN 1 ELSE 0 END AS is_annual, n_rows
FROM (SELECT period_raw, fy_end_raw, CAST(COUNT(*) AS BIGINT) AS n_rows FROM statement_rows GROUP BY period_raw, fy_end_raw)
