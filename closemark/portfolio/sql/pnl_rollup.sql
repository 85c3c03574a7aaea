SELECT
    ['symbol', 'book', 'month', 'total'][1 + grouping(trade_month) + grouping(book) + grouping(symbol)] AS grain,
    trade_month, book, symbol, count(*) AS trades, count(*) FILTER (pnl > 0) AS winning_trades,
    coalesce(sum(qty), 0)::BIGINT AS gross_qty, coalesce(sum(pnl), 0) AS pnl
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS trade_month FROM gold_trade_pnl WHERE isfinite(pnl))
GROUP BY ROLLUP (trade_month, book, symbol)
