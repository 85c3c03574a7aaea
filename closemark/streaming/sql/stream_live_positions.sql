SELECT * FROM gold_positions
