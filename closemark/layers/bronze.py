"""Bronze layer: deduplicate incoming data by key before the upsert. Rows are not validated here."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.text import is_non_empty
from closemark.operators.ranking import deduplicate_by_precedence
from closemark.sources.price_csv import parse_window_file_name

PRICE_KEY = ("ticker", "date")
BAR_PRECEDENCE = ("close", "volume", "open", "high", "low")
WINDOW_PRECEDENCE = ("_window_end", "_source_file", *BAR_PRECEDENCE)

TRADE_KEY = ("trade_id", "version")
TICKET_VALUES = ("symbol", "side", "qty", "price", "trade_ts", "book")
TICKET_COLUMNS = (*TRADE_KEY, *TICKET_VALUES)
LOAD_PRECEDENCE = ("_ingested_at", *TICKET_VALUES)


class NoTickersError(RuntimeError):
    """Raised when no price row has a ticker, since every trade would be rejected as an unknown symbol."""

    def __init__(self, origin: str):
        super().__init__(
            f"{origin} holds no prices under a ticker. Land price files first."
        )


def require_tickers(prices_df: DataFrame, origin: str) -> None:
    if prices_df.filter(is_non_empty("ticker")).isEmpty():
        raise NoTickersError(origin)


def with_window_end(bars_df: DataFrame) -> DataFrame:
    return bars_df.withColumn(
        "_window_end", parse_window_file_name("_source_file").end_key
    )


def incoming_prices(bars_df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Deduplicate prices by ticker and date, preferring the download window with the latest end date."""
    deduplicated_df = deduplicate_by_precedence(
        with_window_end(bars_df), PRICE_KEY, WINDOW_PRECEDENCE
    )
    return deduplicated_df.drop("_window_end").withColumn(
        "_ingested_at", F.lit(ingested_at)
    )


def incoming_trades(tickets_df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Deduplicate tickets by trade ID and version (null-safe), preferring the greatest values for determinism."""
    deduplicated_df = deduplicate_by_precedence(
        tickets_df.select(*TICKET_COLUMNS), TRADE_KEY, TICKET_VALUES
    )
    return deduplicated_df.withColumn("_ingested_at", F.lit(ingested_at))
