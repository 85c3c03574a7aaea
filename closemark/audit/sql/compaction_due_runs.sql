SELECT catalog, row_number() OVER (PARTITION BY catalog ORDER BY run_ts, run_id) AS run_number, run_id, run_ts
FROM (SELECT catalog, run_id, min(run_ts) AS run_ts FROM run_audit GROUP BY ALL)
QUALIFY run_number % 50 = 0
