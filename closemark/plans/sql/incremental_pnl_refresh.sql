SELECT
    trade_id,
    CASE WHEN o.trade_id IS NULL THEN 'insert' WHEN n.trade_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.close_price AS old_close_price,
    n.close_price AS new_close_price,
    o.pnl AS old_pnl,
    n.pnl AS new_pnl
FROM gold_trade_pnl o
FULL JOIN gold_trade_pnl_after_load n USING (trade_id)
WHERE (o.book, o.symbol, o.side, o.qty, o.trade_price, o.trade_date, o.close_date, o.close_price)
    IS DISTINCT FROM (n.book, n.symbol, n.side, n.qty, n.trade_price, n.trade_date, n.close_date, n.close_price)
