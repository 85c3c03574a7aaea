SELECT stored.*
FROM trades_raw stored
ANTI JOIN trade_batch sent
    ON stored.trade_id IS NOT DISTINCT FROM sent.trade_id AND stored.version IS NOT DISTINCT FROM sent.version
UNION ALL
SELECT *, TIMESTAMPTZ '2026-01-10 07:00:00+00'
FROM trade_batch
QUALIFY row_number() OVER (
    PARTITION BY trade_id, version ORDER BY symbol DESC, side DESC, qty DESC, price DESC, trade_ts DESC, book DESC
) = 1
