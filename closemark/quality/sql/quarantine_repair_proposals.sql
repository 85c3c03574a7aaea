WITH tidied AS (
    SELECT
        trade_id,
        version,
        if(contains(rejection_reason, 'unknown_symbol'), upper(trim(symbol)), symbol) AS symbol,
        upper(trim(side)) AS side,
        if(regexp_full_match(qty, '\d+\.0+'), split_part(qty, '.', 1), qty) AS qty,
        price, trade_ts, book,
        rejection_reason AS was_rejected_for,
        _bronze_ingested_at
    FROM silver_trades_quarantine
)
SELECT DISTINCT ON (trade_id) * EXCLUDE (_bronze_ingested_at)
FROM tidied
WHERE list_has_all(['non_numeric_qty', 'invalid_side', 'unknown_symbol'], string_split(was_rejected_for, '; '))
    AND symbol IN (SELECT symbol FROM known_symbols)
    AND side IN ('BUY', 'SELL')
    AND (NOT contains(was_rejected_for, 'qty') OR regexp_full_match(qty, '\d+') AND try_cast(qty AS BIGINT) > 0)
    AND NOT EXISTS (
        SELECT 1 FROM silver_trades_clean live WHERE live.trade_id = tidied.trade_id AND live.version >= tidied.version
    )
ORDER BY version DESC, _bronze_ingested_at DESC, symbol DESC, side DESC, qty DESC, price DESC, trade_ts DESC, book DESC,
    was_rejected_for DESC
