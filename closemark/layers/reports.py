"""Data quality and summary reports for an operator to review after each layer has run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.text import is_non_empty
from closemark.layers.bronze import require_tickers
from closemark.layers.gold import POSITION_KEY
from closemark.operators.running import with_row_number

# The placeholder symbol for an unknown instrument, and the plain numeric formats of a quantity and a price.
PLACEHOLDER_SYMBOL = "ZZZZ.US"
PLAIN_QTY_PATTERN = r"^-?[0-9]+$"
PLAIN_PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def price_coverage(raw_prices: DataFrame) -> DataFrame:
    """Return the row count and date range per ticker."""
    return raw_prices.groupBy("ticker").agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def price_date_range(raw_prices: DataFrame) -> DataFrame:
    """Return one row with the overall date range and the number of known symbols. Raise if there are none."""
    require_tickers(raw_prices, "The bronze price table")
    return price_coverage(raw_prices).agg(
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.count_if(is_non_empty("ticker")).alias("known_symbols"),
    )


def raw_trades_profile(
    raw_trades: DataFrame, placeholder: str = PLACEHOLDER_SYMBOL
) -> DataFrame:
    """Return one row of data quality counts. Numeric checks use regexes, so ``'+12'`` is flagged though it parses."""
    return raw_trades.agg(
        F.count("*").alias("total"),
        F.count_if(~is_non_empty("trade_id")).alias("bad_trade_id"),
        F.count_if(F.isnull("version")).alias("null_version"),
        F.count_if(~F.col("qty").rlike(PLAIN_QTY_PATTERN)).alias("non_numeric_qty"),
        F.count_if(~F.col("price").rlike(PLAIN_PRICE_PATTERN)).alias(
            "non_numeric_price"
        ),
        F.count_if(F.col("symbol") == placeholder).alias("unknown_symbol_rows"),
        F.count_distinct("trade_id").alias("distinct_trade_ids"),
    )


def rejection_summary(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows per combination of rejection reasons."""
    return quarantine.groupBy("rejection_reason").agg(F.count("*").alias("row_count"))


def get_earliest_trades(pnl: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` P&L rows ordered by trade date and id, null dates first."""
    return pnl.orderBy("trade_date", "trade_id").limit(limit)


def list_positions(positions: DataFrame) -> DataFrame:
    """Return all positions, numbered in book and symbol order."""
    numbered = with_row_number(positions, [], POSITION_KEY, "line_no")
    return numbered.select("line_no", *positions.columns).orderBy("line_no")
