SELECT
    trade_id, lag(trade_id) OVER alike AS earlier_trade_id, book, symbol, qty, price,
    epoch_us(trade_ts) - epoch_us(lag(trade_ts) OVER alike) AS gap_micros
FROM complete_trades
WINDOW alike AS (PARTITION BY book, symbol, side, qty, price ORDER BY trade_ts, trade_id)
QUALIFY gap_micros <= 5000000
