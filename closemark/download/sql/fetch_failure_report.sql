WITH answers AS (
    SELECT DISTINCT ON (ticker, start_key, end_key) ticker AS symbol, start_key, end_key, response_id, http_status, body
    FROM fetch_responses
    ORDER BY received_at DESC, response_id DESC
)
SELECT
    fetch_id,
    symbol,
    start_key,
    end_key,
    CASE WHEN response_id IS NULL THEN 'no_answer' WHEN http_status = 429 THEN 'rate_limited' ELSE outcome END AS cause,
    http_status,
    CASE outcome
        WHEN 'http_error' THEN replace(body[:120], chr(10), ' ')
        WHEN 'not_csv' THEN regexp_replace(body, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')[:120]
    END AS body_preview
FROM fetch_and_land_prices
JOIN fetch_windows_resolve USING (fetch_id)
LEFT JOIN answers USING (symbol, start_key, end_key)
WHERE outcome <> 'ok'
