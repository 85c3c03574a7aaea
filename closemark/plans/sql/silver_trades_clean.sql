SELECT
    trade_id, version, symbol, side, qty_cast AS qty, price_cast AS price, ts_cast AS trade_ts,
    timezone('UTC', ts_cast)::DATE AS trade_date, book, _ingested_at AS _bronze_ingested_at
FROM (
    SELECT DISTINCT ON (trade_id) *
    FROM checked_trades
    WHERE rejection_reason = ''
    ORDER BY version DESC, _ingested_at DESC, symbol DESC, side DESC, qty DESC, price DESC, trade_ts DESC, book DESC
)
