SELECT trade_id, movement, version, symbol, book, symbol NOT IN (SELECT symbol FROM known_symbols) AS new_symbol
FROM (
    SELECT *, 'withdrawn' AS movement FROM silver_trades_clean
    UNION ALL
    SELECT *, 'released' FROM silver_trades_clean_after_load
)
WHERE trade_id IN (SELECT trade_id FROM trades_raw)
QUALIFY count(*) OVER (PARTITION BY trade_id) = 1
