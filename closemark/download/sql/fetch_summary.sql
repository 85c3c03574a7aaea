SELECT
    fetch_id,
    count(symbol) AS listed,
    listed > 7 AS over_limit,
    CASE WHEN listed = 0 THEN 'no_tickers' WHEN status <> 'ok' THEN status END AS startup_error,
    count(outcome) AS attempted,
    count(*) FILTER (outcome = 'ok') AS downloaded,
    count(*) FILTER (outcome <> 'ok') AS skipped,
    coalesce(string_agg(symbol, ',' ORDER BY list_position) FILTER (outcome = 'ok'), '') AS downloaded_symbols,
    coalesce(string_agg(symbol, ',' ORDER BY list_position) FILTER (outcome <> 'ok'), '') AS skipped_symbols,
    CASE WHEN startup_error IS NOT NULL THEN 1 WHEN skipped > 0 THEN 2 ELSE 0 END AS exit_code
FROM fetch_windows_resolve
LEFT JOIN ticker_list_normalize USING (fetch_id)
LEFT JOIN fetch_and_land_prices USING (fetch_id, symbol)
GROUP BY fetch_id, status
