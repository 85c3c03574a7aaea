SELECT
    * EXCLUDE (_ingested_at),
    concat_ws(
        '; ',
        CASE WHEN coalesce(ticker, '') = '' OR date IS NULL THEN 'missing_key' END,
        CASE WHEN close IS NULL THEN 'missing_close' END,
        CASE WHEN len([p FOR p IN [open, high, low, close] IF p <= 0 OR NOT isfinite(p)]) > 0 THEN 'bad_price' END,
        CASE WHEN high < low THEN 'high_below_low'
            WHEN open > high OR close > high OR open < low OR close < low THEN 'outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN ticker <> '' AND date IS NOT NULL AND count(DISTINCT close) OVER (PARTITION BY ticker, date) > 1
            THEN 'conflicting_close' END
    ) AS problems
FROM market_prices_raw
QUALIFY problems <> ''
