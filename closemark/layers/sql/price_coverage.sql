SELECT ticker, count(*) AS row_count, min(date) AS min_date, max(date) AS max_date
FROM market_prices_raw
GROUP BY ALL
