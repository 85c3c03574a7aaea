SELECT
    book,
    count(*) AS trades,
    count(*) FILTER (delay < 1) AS same_day,
    count(*) FILTER (delay = 1) AS next_day,
    count(*) FILTER (delay > 1 AND delay < 8) AS within_week,
    count(*) FILTER (delay >= 8) AS later,
    max(delay)::INTEGER AS max_lag_days
FROM (
    SELECT
        book,
        (SELECT min(load_date) FROM checked_trades seen WHERE seen.trade_id = live.trade_id) - trade_date AS delay
    FROM complete_trades live
)
GROUP BY book
