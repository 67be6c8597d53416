SELECT file_name, metric_group, metric_name, first_line,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY first_line) - 1 AS INTEGER) AS order_index
FROM (SELECT file_name, metric_group, metric_name, MIN(line_no) AS first_line
      FROM statement_rows WHERE split_part(file_name, '_', 1) IN ('lrb', 'xjllb', 'zcfzb', 'zyzb') GROUP BY file_name, metric_group, metric_name)
