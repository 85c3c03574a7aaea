SELECT
    book,
    symbol,
    sum(if(side = 'SELL', -qty, qty))::BIGINT AS net_qty,
    sum(qty)::BIGINT AS gross_qty,
    sum(qty * price) / gross_qty AS avg_price,
    count(*) AS trade_count
FROM silver_trades_clean
GROUP BY book, symbol
