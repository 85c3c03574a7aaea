SELECT trade_id, version, qty, price, trade_ts, qty_cast, price_cast, ts_cast
FROM parsed_trades
