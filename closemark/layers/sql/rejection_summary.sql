SELECT rejection_reason, count(*) AS row_count
FROM silver_trades_quarantine
GROUP BY ALL
