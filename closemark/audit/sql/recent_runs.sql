SELECT run_id, task, rows_in, rows_out, rejects, duplicates, run_ts
FROM run_audit
ORDER BY run_ts DESC, run_id, task
LIMIT 10
