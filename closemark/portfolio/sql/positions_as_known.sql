WITH live AS (
    SELECT DISTINCT ON (known_on, trade_id) *
    FROM checked_trades
    JOIN (SELECT DISTINCT last_day(load_date) AS known_on FROM checked_trades) ON load_date <= known_on
    WHERE rejection_reason = ''
    ORDER BY version DESC, _ingested_at DESC, symbol DESC, side DESC, qty DESC, price DESC, trade_ts DESC, book DESC
)
SELECT
    known_on, book, symbol,
    sum(if(side = 'SELL', -qty_cast, qty_cast))::BIGINT AS net_qty,
    sum(qty_cast)::BIGINT AS gross_qty,
    sum(qty_cast * price_cast) / gross_qty AS avg_price,
    count(*) AS trade_count
FROM live
GROUP BY known_on, book, symbol
