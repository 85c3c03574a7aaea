-- Each position's trades are applied one by one to its state: [quantity held, cost, realised].
SELECT
    book, symbol, state[1]::BIGINT AS net_qty,
    CASE WHEN state[1] <> 0 THEN state[2] END AS avg_cost, state[3] AS realized_pnl
FROM (
    SELECT book, symbol, list_reduce(
        list([signed_qty, price, 0] ORDER BY trade_ts, trade_id),
        lambda s, t: CASE
            WHEN s[1] * t[1] >= 0 THEN [s[1] + t[1], (s[1] * s[2] + t[1] * t[2]) / (s[1] + t[1]), s[3]]
            ELSE [
                s[1] + t[1],
                if(abs(t[1]) > abs(s[1]), t[2], s[2]),
                s[3] + least(abs(s[1]), abs(t[1])) * sign(s[1]) * (t[2] - s[2])
            ]
        END
    ) AS state
    FROM complete_trades
    GROUP BY book, symbol
)
