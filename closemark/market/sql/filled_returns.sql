-- The zero-filled return series of the symbols that have enough history and are not constant.
WITH grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT date) FROM daily_returns)) AS date
    FROM (SELECT symbol FROM daily_returns GROUP BY symbol HAVING count(*) >= 60)
)
SELECT symbol, date, coalesce(daily_return, 0) AS filled
FROM grid
LEFT JOIN daily_returns USING (symbol, date)
QUALIFY count(DISTINCT filled) OVER (PARTITION BY symbol) > 1
