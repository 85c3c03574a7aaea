SELECT
    (SELECT count(*) FROM market_prices_raw) AS prices_rows_in,
    (SELECT count(*) FROM silver_prices) AS prices_rows_out,
    count(*) AS trades_rows_in,
    count(*) FILTER (rejection_reason <> '') AS trades_rows_quarantined,
    count(*) FILTER (rejection_reason = '') AS trades_rows_pre_dedup,
    trades_rows_pre_dedup - count(DISTINCT trade_id) FILTER (rejection_reason = '') AS trades_rows_deduped,
    (SELECT count(*) FROM silver_trades_clean) AS trades_rows_out
FROM checked_trades
