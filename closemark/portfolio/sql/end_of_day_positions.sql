SELECT
    book, symbol, trade_date,
    coalesce(sum(qty) FILTER (side = 'BUY'), 0)::BIGINT AS bought_qty,
    coalesce(sum(qty) FILTER (side = 'SELL'), 0)::BIGINT AS sold_qty,
    (sum(sum(signed_qty)) OVER history)::BIGINT AS net_qty,
    lead(trade_date) OVER history AS next_trade_date
FROM complete_trades
GROUP BY book, symbol, trade_date
WINDOW history AS (PARTITION BY book, symbol ORDER BY trade_date)
