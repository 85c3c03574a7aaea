WITH sides AS (
    SELECT *, -1 AS direction FROM gold_trade_pnl
    UNION ALL
    SELECT *, 1 FROM gold_trade_pnl_after_load
),
explained AS (
    SELECT
        *,
        CASE WHEN change_type = 'insert' THEN 'added'
            WHEN change_type = 'delete' THEN 'removed'
            WHEN count(*) OVER (PARTITION BY trade_id, book, symbol, side, qty, trade_price, trade_date) = 2
                THEN 'marked_again'
            ELSE 'amended' END AS cause
    FROM sides
    JOIN incremental_pnl_refresh USING (trade_id)
)
SELECT
    book, cause, count(DISTINCT trade_id) AS trades,
    coalesce(sum(direction * pnl) FILTER (isfinite(pnl)), 0) AS pnl_change
FROM explained
GROUP BY book, cause
