SELECT
    book,
    CASE WHEN pnl > 0 THEN 'gain' ELSE 'loss' END AS direction,
    (row_number() OVER (PARTITION BY book, pnl > 0 ORDER BY round(abs(pnl), 4) DESC, trade_id))::INTEGER AS place,
    trade_id, symbol, trade_date, pnl
FROM gold_trade_pnl
WHERE isfinite(pnl) AND pnl <> 0
QUALIFY place <= 5
