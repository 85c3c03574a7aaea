"""Schemas, partitioning and catalog comments for the published tables of a deployment."""

from closemark.sources.tables import (
    Field,
    TableSpec,
    partition_by_hash,
    partition_by_month,
    partition_by_utc_month,
)

BAR_FIELDS = (
    Field("date", "date", "Trading day of the bar."),
    Field("open", "double", "First price of the day."),
    Field("high", "double", "Highest price of the day."),
    Field("low", "double", "Lowest price of the day."),
    Field(
        "close", "double", "Last price of the day; the price that trades are marked to."
    ),
    Field("volume", "bigint", "Shares traded during the day."),
)

TRADE_ID = Field("trade_id", "string", "Identifier shared by all versions of a trade.")
VERSION = Field(
    "version", "int", "Version of the ticket; a correction has a higher one."
)
SYMBOL = Field(
    "symbol", "string", "Ticker of the instrument, with its exchange suffix."
)
SIDE = Field("side", "string", "Direction of the trade: BUY or SELL.")
BOOK = Field("book", "string", "Book that carries the position; never validated.")
QTY = Field("qty", "bigint", "Shares traded, above zero; null if the ticket gave none.")
TRADE_DATE = Field(
    "trade_date", "date", "UTC date of the execution; null if the ticket gave no time."
)
INGESTED_AT = Field(
    "_ingested_at", "timestamp", "Time of the load that stored the row."
)
BRONZE_INGESTED_AT = Field(
    "_bronze_ingested_at", "timestamp", "Load time of the underlying bronze row."
)
REJECTION_REASON = Field(
    "rejection_reason", "string", "All the broken rules, separated by semicolons."
)

TICKET_FIELDS = (
    TRADE_ID,
    VERSION,
    Field("symbol", "string", "Ticker as written on the ticket."),
    Field("side", "string", "Direction as written on the ticket."),
    Field("qty", "string", "Quantity as written on the ticket."),
    Field("price", "string", "Price as written on the ticket."),
    Field("trade_ts", "string", "Execution time as written on the ticket."),
    BOOK,
)
TRADE_FIELDS = (
    TRADE_ID,
    VERSION,
    SYMBOL,
    SIDE,
    QTY,
    Field(
        "price", "double", "Price per share, above zero; null if the ticket gave none."
    ),
    Field(
        "trade_ts",
        "timestamp",
        "Instant of the execution; null if the ticket gave none.",
    ),
    TRADE_DATE,
    BOOK,
)

SILVER_PROCESSED_AT = Field(
    "_silver_processed_at", "timestamp", "Time of the run that wrote the row."
)
QUARANTINE_TS = Field(
    "_quarantine_ts", "timestamp", "Time of the run that rejected the row."
)
GOLD_PROCESSED_AT = Field(
    "_gold_processed_at", "timestamp", "Time of the run that computed the row."
)
PROCESSING_TIMESTAMP_COLUMNS = (
    SILVER_PROCESSED_AT.name,
    QUARANTINE_TS.name,
    GOLD_PROCESSED_AT.name,
)

BRONZE_PRICES = TableSpec(
    "bronze",
    "market_prices_raw",
    "Daily bars as delivered: typed, but not validated. Upserted by ticker and date.",
    (
        Field(
            "ticker",
            "string",
            "Ticker of the instrument; empty if the file name did not give one.",
        ),
        *BAR_FIELDS,
        Field("_source_file", "string", "File that the row was read from."),
        INGESTED_AT,
    ),
    partition_by_month("date"),
)
BRONZE_TRADES = TableSpec(
    "bronze",
    "trades_raw",
    "Trade tickets as delivered, values unparsed. Upserted by trade id and version, nulls matching.",
    (*TICKET_FIELDS, INGESTED_AT),
    partition_by_utc_month("_ingested_at"),
)
SILVER_PRICES = TableSpec(
    "silver",
    "market_prices",
    "The bronze bars that have a ticker, a date and a close, and so can mark a trade.",
    (SYMBOL, *BAR_FIELDS, BRONZE_INGESTED_AT, SILVER_PROCESSED_AT),
    partition_by_month("date"),
)
SILVER_QUARANTINE = TableSpec(
    "silver",
    "trades_quarantine",
    "The bronze tickets that break a quality rule, unchanged, with all their reasons.",
    (*TICKET_FIELDS, BRONZE_INGESTED_AT, REJECTION_REASON, QUARANTINE_TS),
    partition_by_utc_month("_bronze_ingested_at"),
)
SILVER_TRADES = TableSpec(
    "silver",
    "trades_clean",
    "The latest valid version of each trade, with typed values.",
    (*TRADE_FIELDS, BRONZE_INGESTED_AT, SILVER_PROCESSED_AT),
    partition_by_month("trade_date"),
)
GOLD_PNL = TableSpec(
    "gold",
    "daily_pnl",
    "One row per clean trade, marked to the latest close on or before its trade date.",
    (
        TRADE_ID,
        BOOK,
        SYMBOL,
        SIDE,
        QTY,
        Field("trade_price", "double", "Price per share at which the trade was done."),
        TRADE_DATE,
        Field(
            "close_date",
            "date",
            "Date of the close used as the mark; null if there is none.",
        ),
        Field(
            "close_price", "double", "Close used as the mark; null if there is none."
        ),
        Field("signed_qty", "bigint", "Quantity, negative for a sale."),
        Field("pnl", "double", "Mark minus trade price, times the signed quantity."),
        GOLD_PROCESSED_AT,
    ),
    partition_by_month("trade_date"),
)
GOLD_POSITIONS = TableSpec(
    "gold",
    "positions",
    "Totals of the clean trades per book and symbol, flat positions included.",
    (
        BOOK,
        SYMBOL,
        Field(
            "net_qty", "bigint", "Shares bought minus shares sold; null beyond 64 bits."
        ),
        Field(
            "gross_qty",
            "bigint",
            "Shares bought plus shares sold; null beyond 64 bits.",
        ),
        Field(
            "avg_price",
            "double",
            "Volume-weighted price of buys and sells together; not a cost basis.",
        ),
        Field("trade_count", "bigint", "Number of trades behind the position."),
        GOLD_PROCESSED_AT,
    ),
    partition_by_hash("book", "symbol"),
)
RUN_AUDIT = TableSpec(
    "audit",
    "run_audit",
    "Row counts of every successful daily run, one row per layer.",
    (
        Field("run_id", "string", "UUID shared by the rows of one run."),
        Field(
            "task", "string", "Layer that the counts describe: bronze, silver or gold."
        ),
        Field("catalog", "string", "Deployment that the run belongs to."),
        Field("schema", "string", "Layer that the task wrote to."),
        Field("rows_in", "bigint", "Rows that the layer read."),
        Field(
            "rows_out",
            "bigint",
            "Rows in the layer's tables afterwards, without the quarantine.",
        ),
        Field("rejects", "bigint", "Rows sent to the quarantine."),
        Field(
            "duplicates", "bigint", "Rows dropped as repeats or as superseded versions."
        ),
        Field("run_ts", "timestamp", "Time of the run."),
        Field("env", "string", "Free label for the environment."),
        Field(
            "run_date",
            "string",
            "Free label for the business date; by default the run's UTC date.",
        ),
    ),
)

DATA_TABLES = (
    BRONZE_PRICES,
    BRONZE_TRADES,
    SILVER_PRICES,
    SILVER_QUARANTINE,
    SILVER_TRADES,
    GOLD_PNL,
    GOLD_POSITIONS,
)
PUBLISHED_TABLES = (*DATA_TABLES, RUN_AUDIT)

# Source-of-truth tables, which cannot be rebuilt from other tables.
BRONZE_TABLES = (BRONZE_PRICES, BRONZE_TRADES)
HISTORY_TABLES = (*BRONZE_TABLES, RUN_AUDIT)
