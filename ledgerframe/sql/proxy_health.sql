SELECT run_id, proxy, COALESCE(bool_or(ok), false) AS good, CAST(COUNT(*) AS BIGINT) AS n_probes,
  arg_min_null(latency_s, struct_pack(p := pass_no, t := probed_at, i := probe_id)) FILTER (WHERE ok) AS latency_s,
  arg_max_null(status, struct_pack(p := pass_no, t := probed_at, i := probe_id)) AS last_status
FROM proxy_probes GROUP BY run_id, proxy
