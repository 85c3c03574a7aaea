SELECT
    symbol,
    count(*) AS row_count,
    count(DISTINCT trade_id) FILTER (trade_id <> '') AS trade_ids,
    min(_ingested_at) AS first_seen,
    max(_ingested_at) AS last_seen,
    max(upper(trim(symbol, ' '))) FILTER (upper(trim(symbol, ' ')) IN (SELECT symbol FROM known_symbols))
        AS suggested_symbol
FROM checked_trades
WHERE contains(rejection_reason, 'unknown_symbol')
GROUP BY symbol
