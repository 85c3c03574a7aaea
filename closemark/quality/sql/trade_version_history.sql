SELECT
    trade_id, version, symbol, side, qty_cast AS qty, price_cast AS price, ts_cast AS trade_ts, book, first_seen,
    min(first_seen) OVER (versions ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS superseded_at,
    qty_cast - lag(qty_cast) OVER versions AS qty_change,
    price_cast - lag(price_cast) OVER versions AS price_change
FROM (
    SELECT DISTINCT ON (trade_id, version) *, min(_ingested_at) OVER (PARTITION BY trade_id, version) AS first_seen
    FROM checked_trades
    WHERE rejection_reason = ''
    ORDER BY _ingested_at DESC, symbol DESC, side DESC, qty DESC, price DESC, trade_ts DESC, book DESC
)
WINDOW versions AS (PARTITION BY trade_id ORDER BY version)
