SELECT
    response_id,
    ticker,
    CASE WHEN http_status IS NULL THEN 'request_failed'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN coalesce(stripped, '') = '' THEN 'empty_body'
        WHEN regexp_extract(stripped, '^[^\r\n]*') NOT ILIKE '%date%' THEN 'not_csv'
        ELSE 'ok' END AS verdict,
    strlen(body) AS body_bytes
FROM (SELECT *, regexp_replace(body, '^[\s\pZ]+', '') AS stripped FROM fetch_responses)
