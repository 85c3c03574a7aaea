SELECT DISTINCT ticker AS symbol
FROM market_prices_raw
WHERE ticker <> ''
