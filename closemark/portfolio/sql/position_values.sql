-- Each position at its symbol's latest close, and what was paid for it.
SELECT book, symbol, sum(signed_qty) * close AS worth, sum(signed_qty * price) AS paid
FROM complete_trades
LEFT JOIN (SELECT symbol, arg_max(close, date) AS close FROM daily_bars GROUP BY symbol) USING (symbol)
GROUP BY book, symbol, close
