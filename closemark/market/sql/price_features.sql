SELECT
    *,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS mean_close_20,
    CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent END AS volatility_20,
    close / max(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS drawdown
FROM (
    SELECT symbol, date, close, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return
    FROM daily_bars
)
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
