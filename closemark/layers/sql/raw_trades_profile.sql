SELECT
    count(*) AS total,
    count(*) FILTER (coalesce(trade_id, '') = '') AS bad_trade_id,
    count(*) - count(version) AS null_version,
    count(*) FILTER (NOT regexp_full_match(qty, '-?[0-9]+(\r\n|\r|\n)?')) AS non_numeric_qty,
    count(*) FILTER (NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?(\r\n|\r|\n)?')) AS non_numeric_price,
    count(*) FILTER (symbol = 'ZZZZ.US') AS unknown_symbol_rows,
    count(DISTINCT trade_id) AS distinct_trade_ids
FROM trades_raw
