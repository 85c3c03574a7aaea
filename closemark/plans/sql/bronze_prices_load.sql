WITH incoming AS (
    SELECT *, TIMESTAMPTZ '2026-01-10 07:00:00+00' AS _ingested_at
    FROM price_files_parse
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY CASE WHEN ticker <> '' THEN right(_source_file, 12) END DESC, _source_file DESC,
            close DESC, volume DESC, open DESC, high DESC, low DESC
    ) = 1
)
SELECT stored.*
FROM market_prices_raw stored
ANTI JOIN incoming
    ON stored.ticker IS NOT DISTINCT FROM incoming.ticker AND stored.date IS NOT DISTINCT FROM incoming.date
UNION ALL
SELECT * FROM incoming
