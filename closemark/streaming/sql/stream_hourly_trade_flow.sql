SELECT
    book,
    timezone('UTC', date_trunc('hour', timezone('UTC', ts_cast))) AS hour_start,
    count(*) AS tickets,
    count(*) FILTER (version > 1) AS corrections,
    coalesce(sum(qty_cast), 0)::BIGINT AS ticket_qty
FROM (SELECT DISTINCT * EXCLUDE (_ingested_at, load_date) FROM checked_trades)
WHERE rejection_reason = '' AND trade_ts IS NOT NULL
GROUP BY ALL
