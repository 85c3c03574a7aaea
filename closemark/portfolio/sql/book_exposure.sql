SELECT
    book,
    coalesce(sum(worth) FILTER (worth > 0), 0) AS long_value,
    coalesce(sum(worth) FILTER (worth < 0), 0) AS short_value,
    coalesce(sum(worth - paid), 0) AS total_pnl,
    max(abs(worth)) / nullif(sum(abs(worth)), 0) AS largest_share,
    count(*) - count(worth) AS unpriced_symbols
FROM position_values
GROUP BY book
