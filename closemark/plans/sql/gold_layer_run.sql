SELECT
    (SELECT count(*) FROM silver_trades_clean) AS clean_trades,
    count(*) AS pnl_rows,
    count(*) - count(close_price) AS pnl_no_close_match,
    (SELECT count(*) FROM gold_positions) AS positions_rows
FROM gold_trade_pnl
