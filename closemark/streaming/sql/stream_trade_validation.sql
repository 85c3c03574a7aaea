SELECT load_date, rejection_reason, count(*) AS row_count
FROM checked_trades
GROUP BY ALL
