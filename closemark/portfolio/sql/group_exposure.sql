SELECT
    book, coalesce(group_symbol, symbol) AS group_symbol,
    count(*) AS symbols, sum(worth) AS net_value, sum(abs(worth)) AS gross_value
FROM position_values
LEFT JOIN comovement_groups USING (symbol)
WHERE worth <> 0
GROUP BY ALL
