WITH grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT date) FROM daily_bars)) AS date
    FROM (SELECT DISTINCT symbol FROM daily_bars)
)
SELECT grid.symbol, grid.date, close, bars.date AS close_date, (grid.date - bars.date)::INTEGER AS age_days
FROM grid
ASOF JOIN daily_bars bars ON grid.symbol = bars.symbol AND grid.date >= bars.date
