SELECT *, greatest(max(cumulative_pnl) OVER (PARTITION BY book ORDER BY trade_date), 0) - cumulative_pnl AS drawdown
FROM (
    SELECT *, sum(pnl) OVER (PARTITION BY book ORDER BY trade_date) AS cumulative_pnl
    FROM (
        SELECT
            book, trade_date, count(*) AS trades,
            count(*) - count(*) FILTER (isfinite(pnl)) AS trades_without_pnl,
            coalesce(sum(pnl) FILTER (isfinite(pnl)), 0) AS pnl
        FROM gold_trade_pnl
        WHERE trade_date IS NOT NULL
        GROUP BY book, trade_date
    )
)
