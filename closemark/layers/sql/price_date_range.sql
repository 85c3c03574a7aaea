SELECT min(date) AS min_date, max(date) AS max_date, count(DISTINCT nullif(ticker, '')) AS known_symbols
FROM market_prices_raw
