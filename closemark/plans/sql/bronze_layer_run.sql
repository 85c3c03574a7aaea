SELECT
    *,
    csv_rows + batch_rows AS rows_in,
    price_rows + trade_rows AS rows_out,
    0::BIGINT AS rejects,
    greatest(rows_in - rows_out, 0) AS duplicates
FROM (
    SELECT
        (SELECT count(*) FROM price_files_parse) AS csv_rows,
        (SELECT count(*) FROM trade_batch) AS batch_rows,
        (SELECT count(*) FROM bronze_prices_load) AS price_rows,
        (SELECT count(*) FROM bronze_trades_load) AS trade_rows
)
