-- Every stored ticket with the rules that it breaks; none for a valid one.
SELECT
    *,
    concat_ws(
        '; ',
        CASE WHEN coalesce(trade_id, '') = '' THEN 'null_or_empty_trade_id' END,
        CASE WHEN version IS NULL THEN 'null_version' END,
        CASE WHEN qty IS NOT NULL AND qty_cast IS NULL THEN 'non_numeric_qty' END,
        CASE WHEN price IS NOT NULL AND price_cast IS NULL THEN 'non_numeric_price' END,
        CASE WHEN trade_ts IS NOT NULL AND ts_cast IS NULL THEN 'non_parseable_trade_ts' END,
        CASE WHEN qty_cast <= 0 THEN 'non_positive_qty' END,
        CASE WHEN price_cast <= 0 THEN 'non_positive_price' END,
        CASE WHEN coalesce(side, '') NOT IN ('BUY', 'SELL') THEN 'invalid_side' END,
        CASE WHEN coalesce(symbol, '') NOT IN (SELECT symbol FROM known_symbols) THEN 'unknown_symbol' END
    ) AS rejection_reason,
    timezone('UTC', _ingested_at)::DATE AS load_date
FROM parsed_trades
