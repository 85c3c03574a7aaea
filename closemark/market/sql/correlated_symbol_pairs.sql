SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, corr(a.filled, b.filled) AS correlation
FROM filled_returns a
JOIN filled_returns b ON a.date = b.date AND a.symbol < b.symbol
GROUP BY symbol_a, symbol_b
HAVING correlation >= 0.9
