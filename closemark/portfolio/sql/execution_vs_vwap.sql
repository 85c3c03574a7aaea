WITH trades AS (
    SELECT *, sum(qty * price) OVER same_day / sum(qty) OVER same_day AS benchmark
    FROM complete_trades
    WINDOW same_day AS (PARTITION BY symbol, trade_date)
)
SELECT
    book, symbol, side, sum(qty)::BIGINT AS qty,
    weighted_avg(price, trades.qty) AS avg_price,
    weighted_avg(benchmark, trades.qty) AS benchmark_price,
    avg_price / benchmark_price AS price_ratio
FROM trades
GROUP BY book, symbol, side
