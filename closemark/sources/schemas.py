"""Explicit schemas for all inputs. Schema inference is never used."""

TRADE_TICKETS_SCHEMA = (
    "trade_id string, version int, symbol string, side string, qty string, price string, "
    "trade_ts string, book string"
)
RAW_TRADES_SCHEMA = f"{TRADE_TICKETS_SCHEMA}, _ingested_at timestamp"
RAW_PRICES_SCHEMA = (
    "ticker string, date date, open double, high double, low double, close double, volume bigint, "
    "_source_file string, _ingested_at timestamp"
)

# Input tables in a data folder, each stored as <name>.parquet.
INPUT_TABLE_SCHEMAS = {
    "trades_raw": RAW_TRADES_SCHEMA,
    "trade_batch": TRADE_TICKETS_SCHEMA,
    "market_prices_raw": RAW_PRICES_SCHEMA,
    "price_files": "file_name string, content string, landed_at timestamp",
    "bulk_files": "file_path string, content string",
    "bulk_archives": "archive_name string, content binary, landed_at timestamp",
    "fetch_requests": "fetch_id bigint, requested_at timestamp, start_arg string, end_arg string",
    "ticker_lines": "fetch_id bigint, line_no int, line_text string",
    "fetch_responses": (
        "response_id bigint, ticker string, start_key string, end_key string, http_status int, "
        "body string, received_at timestamp"
    ),
    "run_audit": (
        "run_id string, task string, catalog string, schema string, rows_in bigint, rows_out bigint, "
        "rejects bigint, duplicates bigint, run_ts timestamp, env string, run_date string"
    ),
}
