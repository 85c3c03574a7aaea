SELECT DISTINCT ON (live.trade_id)
    live.trade_id, live.book, live.symbol, live.version AS live_version,
    count(*) OVER (PARTITION BY live.trade_id) AS rejected_rows, rejected.version AS rejected_version, rejection_reason
FROM silver_trades_clean live
JOIN silver_trades_quarantine rejected ON live.trade_id = rejected.trade_id AND rejected.version > live.version
ORDER BY rejected.version DESC, rejected._bronze_ingested_at DESC, rejection_reason DESC
