WITH volumes AS (
    SELECT symbol, list_avg(list(volume ORDER BY date DESC)[:20]) AS daily_volume
    FROM daily_bars
    WHERE volume > 0
    GROUP BY symbol
)
SELECT
    book, symbol, sum(signed_qty)::BIGINT AS net_qty, daily_volume, 10 * abs(net_qty) / daily_volume AS days_to_unwind
FROM complete_trades
LEFT JOIN volumes USING (symbol)
GROUP BY book, symbol, daily_volume
HAVING net_qty <> 0
