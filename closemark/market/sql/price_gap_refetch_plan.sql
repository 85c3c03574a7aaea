SELECT
    symbol,
    min(date) AS gap_start,
    max(date) AS gap_end,
    count(*) AS missing_days,
    gap_end = (SELECT max(date) FROM daily_bars) AS open_ended,
    symbol || strftime(gap_start, '_%Y%m%d') || strftime(gap_end, '_%Y%m%d.csv') AS file_name
FROM closes_forward_filled
WHERE age_days > 0
GROUP BY symbol, close_date
