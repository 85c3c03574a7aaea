WITH units AS (
    SELECT *, sum(qty) OVER (PARTITION BY book, symbol, side ORDER BY trade_ts, trade_id) AS upto
    FROM complete_trades
)
SELECT
    b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id, b.book, b.symbol,
    (least(b.upto, s.upto) - greatest(b.upto - b.qty, s.upto - s.qty))::BIGINT AS matched_qty,
    matched_qty * (s.price - b.price) AS realized_pnl,
    greatest(b.trade_date, s.trade_date) AS closed_date
FROM units b
JOIN units s ON b.book IS NOT DISTINCT FROM s.book AND b.symbol = s.symbol
WHERE b.side = 'BUY' AND s.side = 'SELL' AND matched_qty > 0
