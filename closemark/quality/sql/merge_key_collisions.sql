SELECT
    trade_id,
    version,
    count(*) FILTER (is_new) AS batch_rows,
    count(*) FILTER (NOT is_new) AS stored_rows,
    count(DISTINCT [symbol, side, qty, price, trade_ts, book]) FILTER (is_new) AS batch_variants,
    count(DISTINCT [symbol, side, qty, price, trade_ts, book]) - 1 AS lost_variants
FROM (SELECT *, true AS is_new FROM trade_batch UNION ALL SELECT * EXCLUDE (_ingested_at), false FROM trades_raw)
GROUP BY trade_id, version
HAVING batch_rows > 0 AND lost_variants > 0
