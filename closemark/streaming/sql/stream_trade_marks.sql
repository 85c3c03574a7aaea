SELECT * FROM gold_trade_pnl
