WITH marks AS (
    SELECT DISTINCT ON (symbol, date) symbol, date, close
    FROM silver_prices
    ORDER BY _bronze_ingested_at DESC, close DESC
),
originals AS (
    SELECT DISTINCT ON (trade_id) trade_id, (close - price) * if(side = 'SELL', -qty, qty) AS first_pnl
    FROM trade_version_history versions
    ASOF LEFT JOIN marks ON versions.symbol = marks.symbol AND (trade_ts AT TIME ZONE 'UTC')::DATE >= date
    WHERE superseded_at IS NOT NULL
    ORDER BY version
)
SELECT
    book, count(*) AS corrected_trades, count(*) FILTER (shift > 0) AS raised, count(*) FILTER (shift < 0) AS lowered,
    sum(shift) AS net_change, sum(abs(shift)) AS gross_change
FROM (
    SELECT book, if(isfinite(pnl - first_pnl), pnl - first_pnl, 0) AS shift
    FROM gold_trade_pnl
    JOIN originals USING (trade_id)
)
GROUP BY book
