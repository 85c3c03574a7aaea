"""Daily price bars and the per-symbol features derived from them.

After deduplication a symbol has at most one row per day, so window partitions by symbol are always small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closemark.functions.dates import week_start
from closemark.functions.text import is_non_empty
from closemark.layers.bronze import BAR_PRECEDENCE
from closemark.operators.ranking import deduplicate_by_precedence

BAR_KEY = ("symbol", "date")


def has_valid_close() -> Column:
    return F.expr("close > 0 AND close < double('Infinity')")


def filter_valid_prices(raw_prices: DataFrame) -> DataFrame:
    """Keep rows with a ticker, a date and a finite positive close, and rename ``ticker`` to ``symbol``."""
    is_valid = is_non_empty("ticker") & F.col("date").isNotNull() & has_valid_close()
    return raw_prices.filter(is_valid).withColumnRenamed("ticker", "symbol")


def daily_bars(raw_prices: DataFrame) -> DataFrame:
    """Return the most recently ingested valid row per symbol and date. Of the OHLCV values, only close is validated."""
    valid_prices = filter_valid_prices(raw_prices).drop("_source_file")
    return deduplicate_by_precedence(
        valid_prices, BAR_KEY, ["_ingested_at", *BAR_PRECEDENCE]
    ).drop("_ingested_at")


def daily_closes(raw_prices: DataFrame) -> DataFrame:
    """Return the same closes as :func:`daily_bars`, without reading the columns used only as tiebreakers."""
    valid_prices = filter_valid_prices(raw_prices).select(
        *BAR_KEY, "close", "_ingested_at"
    )
    return deduplicate_by_precedence(
        valid_prices, BAR_KEY, ["_ingested_at", "close"]
    ).drop("_ingested_at")


def get_latest_closes(closes: DataFrame) -> DataFrame:
    """Return the latest close for each symbol, regardless of staleness."""
    return closes.groupBy("symbol").agg(F.max_by("close", "date").alias("close"))


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("date")


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add the return since the symbol's previous bar, regardless of date gaps. Returns are not split-adjusted."""
    return closes.withColumn(
        "daily_return", F.col("close") / F.lag("close").over(symbol_date_window()) - 1
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Return ``symbol``, ``date`` and ``daily_return`` for every bar except each symbol's first."""
    return (
        with_daily_return(closes)
        .filter("daily_return IS NOT NULL")
        .select(*BAR_KEY, "daily_return")
    )


def compute_price_features(closes: DataFrame, window_size: int = 20) -> DataFrame:
    """Add daily return, moving average, volatility and drawdown. Rolling values need ``window_size`` observations."""
    rolling_window = symbol_date_window().rowsBetween(
        1 - window_size, Window.currentRow
    )
    expanding_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bar_number = F.row_number().over(symbol_date_window())
    return with_daily_return(closes).withColumns(
        {
            f"mean_close_{window_size}": F.when(
                bar_number >= window_size, F.avg("close").over(rolling_window)
            ),
            f"volatility_{window_size}": F.when(
                bar_number > window_size,
                F.stddev_samp("daily_return").over(rolling_window),
            ),
            "drawdown": F.col("close") / F.max("close").over(expanding_window) - 1,
        }
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and Monday-to-Sunday week, ignoring nulls."""
    return bars.groupBy("symbol", week_start("date").alias("week_start")).agg(
        F.expr("min_by(open, if(open IS NULL, NULL, date)) AS open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("trading_days"),
    )
