SELECT
    trade_id, book, trades.symbol, trade_date, price, low, high,
    price / CASE WHEN price > high THEN high ELSE low END - 1 AS deviation
FROM complete_trades trades
JOIN daily_bars bars ON trades.symbol = bars.symbol AND trade_date = date
WHERE isfinite(low) AND isfinite(high) AND low > 0 AND low <= high AND price NOT BETWEEN low AND high
