WITH marks AS (
    SELECT DISTINCT ON (symbol, date) symbol, date, close
    FROM silver_prices
    ORDER BY _bronze_ingested_at DESC, close DESC
)
SELECT
    trade_id, book, trades.symbol, side, qty, price AS trade_price, trade_date,
    date AS close_date, close AS close_price,
    if(side = 'SELL', -qty, qty) AS signed_qty, (close - price) * signed_qty AS pnl
FROM silver_trades_clean trades
ASOF LEFT JOIN marks ON trades.symbol = marks.symbol AND trade_date >= date
