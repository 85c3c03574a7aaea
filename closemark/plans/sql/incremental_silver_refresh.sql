SELECT * FROM silver_trades_clean_after_load
