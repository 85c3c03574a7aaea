SELECT DISTINCT ON (trade_id, version) *
FROM trades_raw
ORDER BY _ingested_at DESC, symbol DESC, side DESC, qty DESC, price DESC, trade_ts DESC, book DESC
