SELECT
    trade_id, version, symbol, side, qty, price, trade_ts, book, _ingested_at AS _bronze_ingested_at, rejection_reason
FROM checked_trades
WHERE rejection_reason <> ''
