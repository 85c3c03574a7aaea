WITH RECURSIVE reached (symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM filled_returns
    UNION
    SELECT symbol, if(other = symbol_a, symbol_b, symbol_a)
    FROM reached
    JOIN correlated_symbol_pairs ON other IN (symbol_a, symbol_b)
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size
FROM reached
GROUP BY symbol
