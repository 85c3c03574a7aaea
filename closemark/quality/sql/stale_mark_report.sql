SELECT
    symbol,
    count(*) AS trades,
    count(*) - count(trade_date) AS undated,
    count(trade_date) - count(close_date) AS unmarked,
    count(*) FILTER (trade_date = close_date) AS same_day,
    count(*) FILTER (trade_date - close_date IN (1, 2, 3, 4)) AS recent,
    count(*) FILTER (trade_date - close_date >= 5) AS stale,
    max(trade_date - close_date)::INTEGER AS max_age_days
FROM gold_trade_pnl
GROUP BY symbol
