WITH valuations AS (
    SELECT
        book, bars.symbol, date, sum(signed_qty) AS held, held * close AS worth, worth - sum(signed_qty * price) AS gain
    FROM complete_trades trades
    JOIN daily_bars bars ON trades.symbol = bars.symbol AND trade_date <= date
    GROUP BY book, bars.symbol, date, close
)
SELECT book, date, count(*) FILTER (held <> 0) AS open_positions, sum(worth) AS market_value, sum(step) AS day_pnl
FROM (SELECT *, gain - lag(gain, 1, 0) OVER (PARTITION BY book, symbol ORDER BY date) AS step FROM valuations)
GROUP BY book, date
