"""Report queries over the layers of a data directory. They do not publish any tables."""

from pyspark.sql import DataFrame, SparkSession

from closemark.layers import reports, silver
from closemark.snapshot import open_snapshot


def trades_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw quantity, price and timestamp with its parsed value, to debug parse failures."""
    tickets = open_snapshot(spark, data_dir).raw_trades.select(
        "trade_id", "version", "qty", "price", "trade_ts"
    )
    return silver.with_parsed_values(tickets)


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range per stored ticker, to verify a price load."""
    return reports.price_coverage(open_snapshot(spark, data_dir).raw_prices).orderBy(
        "ticker"
    )


def price_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the stored prices and the number of known symbols."""
    return reports.price_date_range(open_snapshot(spark, data_dir).raw_prices)


def raw_trades_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality profile of the stored tickets."""
    return reports.raw_trades_profile(open_snapshot(spark, data_dir).raw_trades)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per combination of failed rules, most frequent first."""
    counts = reports.rejection_summary(open_snapshot(spark, data_dir).quarantine)
    return counts.orderBy(counts.row_count.desc(), "rejection_reason")


def first_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest P&L rows, as a spot check."""
    return reports.get_earliest_trades(open_snapshot(spark, data_dir).trade_pnl)


def positions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered listing of all positions."""
    return reports.list_positions(open_snapshot(spark, data_dir).positions)
