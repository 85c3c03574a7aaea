SELECT *
FROM gold_trade_pnl
ORDER BY trade_date NULLS FIRST, trade_id
LIMIT 10
