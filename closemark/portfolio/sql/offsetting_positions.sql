SELECT
    symbol, count(*) FILTER (held > 0) AS long_books, count(*) FILTER (held < 0) AS short_books,
    sum(held)::BIGINT AS net_qty,
    least(sum(held) FILTER (held > 0), -sum(held) FILTER (held < 0))::BIGINT AS offset_qty,
    offset_qty * close AS offset_value
FROM (SELECT symbol, sum(signed_qty) AS held FROM complete_trades GROUP BY book, symbol)
LEFT JOIN (SELECT symbol, arg_max(close, date) AS close FROM daily_bars GROUP BY symbol) USING (symbol)
GROUP BY symbol, close
HAVING long_books > 0 AND short_books > 0
