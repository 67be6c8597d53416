SELECT split_part(file_name, '_', 1) AS statement, file_name AS batch_id, line_no AS seq, period_raw,
       CASE WHEN split_part(file_name, '_', 1) <> 'zyzb' THEN fy_end_raw END AS fy_end_raw, value_raw, metric_group, metric_name, code, currency
FROM statement_rows WHERE split_part(file_name, '_', 1) IN ('lrb', 'xjllb', 'zcfzb', 'zyzb')
