SELECT DISTINCT ON (ticker, date) ticker AS symbol, date, open, high, low, close, volume
FROM market_prices_raw
WHERE ticker <> '' AND date IS NOT NULL AND isfinite(close) AND close > 0
ORDER BY _ingested_at DESC, close DESC, volume DESC, open DESC, high DESC, low DESC
