WITH origins AS (
    SELECT DISTINCT ON (ticker, date) ticker AS symbol, date AS close_date, _source_file
    FROM market_prices_raw
    WHERE close IS NOT NULL
    ORDER BY _ingested_at DESC, close DESC, _source_file DESC
)
SELECT
    _source_file, count(DISTINCT (symbol, close_date)) AS closes_used,
    min(close_date) AS first_date, max(close_date) AS last_date,
    count(*) AS marked_trades, coalesce(sum(pnl) FILTER (isfinite(pnl)), 0) AS pnl
FROM gold_trade_pnl
JOIN origins USING (symbol, close_date)
GROUP BY _source_file
