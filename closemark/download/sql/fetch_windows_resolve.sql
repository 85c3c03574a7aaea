WITH bounds AS (
    SELECT
        fetch_id,
        CASE WHEN coalesce(end_arg, '') = '' THEN timezone('UTC', requested_at)::DATE
            WHEN regexp_full_match(end_arg, '\d{4}-\d\d?-\d\d?') THEN try_cast(end_arg AS DATE) END AS last_day,
        CASE WHEN coalesce(start_arg, '') = '' THEN last_day - 90
            WHEN regexp_full_match(start_arg, '\d{4}-\d\d?-\d\d?') THEN try_cast(start_arg AS DATE) END AS first_day
    FROM fetch_requests
)
SELECT
    fetch_id,
    CASE WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
        WHEN first_day > last_day THEN 'start_after_end' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN first_day END AS start_date,
    CASE WHEN status = 'ok' THEN last_day END AS end_date,
    strftime(start_date, '%Y%m%d') AS start_key,
    strftime(end_date, '%Y%m%d') AS end_key
FROM bounds
