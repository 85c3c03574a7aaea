SELECT * FROM gold_trade_pnl_after_load
