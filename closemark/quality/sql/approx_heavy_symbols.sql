SELECT symbol, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM trades_raw
WHERE symbol IS NOT NULL
GROUP BY symbol
QUALIFY estimated_rows >= 0.005 * total_rows
