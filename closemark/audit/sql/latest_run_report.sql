SELECT
    catalog, task, run_id, rows_in, rows_out, rejects, duplicates, run_ts,
    list_has_all(list(task) OVER (PARTITION BY catalog), ['bronze', 'silver', 'gold']) AS all_layers
FROM run_audit
JOIN (SELECT DISTINCT ON (catalog) catalog, run_id FROM run_audit ORDER BY run_ts DESC, run_id DESC)
    USING (catalog, run_id)
