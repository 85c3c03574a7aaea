SELECT row_number() OVER (ORDER BY book NULLS FIRST, symbol) AS line_no, *
FROM gold_positions
