WITH steps AS (
    SELECT symbol, date, close, lag(date) OVER bars AS previous_date, lag(close) OVER bars AS previous_close
    FROM daily_bars
    WINDOW bars AS (PARTITION BY symbol ORDER BY date)
)
SELECT
    book, date,
    sum(if(trade_date <= previous_date, signed_qty * (close - previous_close), 0)) AS carry_pnl,
    sum(if(trade_date <= previous_date, 0, signed_qty * (close - price))) AS trading_pnl,
    carry_pnl + trading_pnl AS day_pnl
FROM complete_trades trades
JOIN steps ON trades.symbol = steps.symbol AND trade_date <= date
GROUP BY book, date
