WITH offered AS (
    SELECT ticker AS symbol, date, max(close) AS bulk_close
    FROM bulk_tree_load
    WHERE ticker <> '' AND isfinite(close) AND close > 0
        AND date BETWEEN (SELECT min(date) FROM daily_bars) AND (SELECT max(date) FROM daily_bars)
    GROUP BY ALL
)
SELECT
    symbol,
    count(*) FILTER (abs(bulk_close - close) < 0.005) AS agreeing_days,
    count(bulk_close - close) - agreeing_days AS differing_days,
    count(*) - count(close) AS bulk_only_days,
    count(*) - count(bulk_close) AS stored_only_days,
    max(abs(bulk_close - close)) AS max_difference
FROM offered
FULL JOIN daily_bars USING (symbol, date)
GROUP BY symbol
HAVING count(bulk_close) > 0
