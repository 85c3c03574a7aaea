-- The counts that the daily job logs for each layer.
SELECT 'bronze' AS task, rows_in, rows_out, rejects, duplicates
FROM bronze_layer_run
UNION ALL
SELECT
    'silver', prices_rows_in + trades_rows_in, prices_rows_out + trades_rows_out,
    trades_rows_quarantined, trades_rows_deduped
FROM silver_layer_run_after_load
UNION ALL
SELECT 'gold', clean_trades, pnl_rows + positions_rows, 0, 0
FROM gold_layer_run_after_load
