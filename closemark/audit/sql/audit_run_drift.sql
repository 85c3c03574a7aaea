SELECT
    *,
    coalesce(reject_rate > 2 * baseline_rate, false) AS reject_spike,
    coalesce(2 * rows_in < previous_rows_in, false) AS input_drop
FROM (
    SELECT
        run_id, catalog, run_ts, rows_in,
        lag(rows_in) OVER runs AS previous_rows_in,
        CASE WHEN rows_in > 0 THEN rejects / rows_in END AS reject_rate,
        CASE WHEN sum(rows_in) OVER week > 0 THEN sum(rejects) OVER week / sum(rows_in) OVER week END AS baseline_rate
    FROM run_audit
    WHERE task = 'silver'
    WINDOW
        runs AS (PARTITION BY catalog ORDER BY run_ts, run_id),
        week AS (runs ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
