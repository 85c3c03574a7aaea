WITH moves AS (
    SELECT
        symbol, date, close,
        ln(lag(close) OVER history) - ln(close) AS fall,
        ln(lag(close, 2) OVER history) - ln(lead(close) OVER history) AS lasting_fall,
        volume / exp(avg(ln(if(volume > 0, volume, NULL))) OVER recent) AS relative_volume
    FROM daily_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY date),
        recent AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
),
tolerances AS (
    SELECT symbol, least(greatest(5 * median(abs(fall)), 0.02), 0.07) AS tolerance FROM moves GROUP BY symbol
),
ratios AS (
    SELECT unnest([shares, 1 / shares]) AS split_ratio
    FROM (SELECT unnest([1.5, 2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 30, 40, 50, 100]::DOUBLE[]) AS shares)
)
SELECT symbol, date, close, split_ratio, close / coalesce(product(split_ratio) OVER later, 1) AS adjusted_close
FROM moves
JOIN tolerances USING (symbol)
LEFT JOIN ratios ON abs(fall - ln(split_ratio)) <= tolerance
    AND abs(lasting_fall - ln(split_ratio)) <= 2 * tolerance
    AND coalesce(relative_volume, 0) <= 4 * greatest(split_ratio, 1)
WINDOW later AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
