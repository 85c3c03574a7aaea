SELECT * FROM gold_trade_pnl_after_price_load
