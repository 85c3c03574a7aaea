-- Every stored ticket with its quantity, price and time parsed.
SELECT
    * EXCLUDE (qty_text, price_text, ts_parts),
    CASE WHEN regexp_full_match(qty_text, '[+-]?[0-9]+') THEN try_cast(qty_text AS BIGINT) END AS qty_cast,
    CASE WHEN regexp_full_match(price_text, '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)')
        THEN try_cast(price_text AS DOUBLE) END AS price_cast,
    try_cast(
        ts_parts.date || ' ' || coalesce(nullif(ts_parts.minutes, ''), '00:00')
        || coalesce(nullif(ts_parts.seconds, ''), ':00') || coalesce(nullif(ts_parts.zone, ''), 'Z')
        AS TIMESTAMPTZ
    ) AS ts_cast
FROM (
    SELECT
        *,
        regexp_replace(qty, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS qty_text,
        regexp_replace(price, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS price_text,
        regexp_extract(
            trade_ts,
            '^[[:space:]]*(\d{4}-\d\d?-\d\d?)'
            || '(?:[ T]((?:[01]?\d|2[0-3]):\d\d?)(:\d\d?(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?[[:space:]]*$',
            ['date', 'minutes', 'seconds', 'zone']
        ) AS ts_parts
    FROM trades_raw
)
