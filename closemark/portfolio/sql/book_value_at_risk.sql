WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT date) FROM daily_returns)) AS date FROM position_values
),
worst AS (
    SELECT book, -sum(coalesce(worth * daily_return, 0)) AS loss
    FROM grid
    LEFT JOIN daily_returns USING (symbol, date)
    GROUP BY book, date
    QUALIFY row_number() OVER (PARTITION BY book ORDER BY loss DESC) <= ceil(count(*) OVER (PARTITION BY book) / 20)
)
SELECT
    books.book,
    (SELECT count(DISTINCT date) FROM daily_returns) AS scenarios,
    min(loss) AS value_at_risk,
    avg(loss) AS expected_shortfall
FROM (SELECT DISTINCT book FROM position_values) books
LEFT JOIN worst ON books.book IS NOT DISTINCT FROM worst.book
GROUP BY books.book
