SELECT ticker AS symbol, date, open, high, low, close, volume, _ingested_at AS _bronze_ingested_at
FROM market_prices_raw
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
