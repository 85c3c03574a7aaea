WITH answers AS (
    SELECT DISTINCT ON (ticker, start_key, end_key) ticker AS symbol, start_key, end_key, verdict, body_bytes
    FROM fetch_responses
    JOIN payload_screen USING (response_id, ticker)
    ORDER BY received_at DESC, response_id DESC
)
SELECT
    fetch_id,
    symbol,
    coalesce(verdict, 'request_failed') AS outcome,
    CASE WHEN outcome = 'ok' THEN concat_ws('_', symbol, start_key, end_key) || '.csv' END AS file_name,
    CASE WHEN outcome = 'ok' THEN body_bytes END AS file_bytes
FROM ticker_list_normalize
JOIN fetch_windows_resolve USING (fetch_id)
LEFT JOIN answers USING (symbol, start_key, end_key)
WHERE status = 'ok'
