SELECT
    symbol, date, o.close AS old_close, n.close AS new_close,
    (SELECT count(*) FROM gold_trade_pnl marked WHERE marked.symbol = o.symbol AND close_date = o.date) AS marked_trades
FROM daily_bars o
LEFT JOIN daily_bars_after_load n USING (symbol, date)
WHERE n.close IS NULL OR n.close <> o.close
