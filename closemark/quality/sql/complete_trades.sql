SELECT * EXCLUDE (_bronze_ingested_at), if(side = 'SELL', -qty, qty) AS signed_qty, qty * price AS notional
FROM silver_trades_clean
WHERE qty IS NOT NULL AND trade_ts IS NOT NULL AND isfinite(price)
