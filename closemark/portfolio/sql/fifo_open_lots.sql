WITH matched AS (
    SELECT trade_id, sum(matched_qty) AS closed_qty
    FROM (SELECT unnest([buy_trade_id, sell_trade_id]) AS trade_id, matched_qty FROM fifo_realized_pnl)
    GROUP BY trade_id
)
SELECT
    trade_id, book, symbol, trade_date, (sign(signed_qty) * (qty - coalesce(closed_qty, 0)))::BIGINT AS open_qty,
    price, open_qty * (close - price) AS unrealized_pnl
FROM complete_trades
LEFT JOIN matched USING (trade_id)
LEFT JOIN (SELECT symbol, arg_max(close, date) AS close FROM daily_bars GROUP BY symbol) USING (symbol)
WHERE open_qty <> 0
