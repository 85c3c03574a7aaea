"""Price analytics queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from closemark.market import bars, comovement, splits, trading_days
from closemark.snapshot import open_snapshot


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid bar per symbol and day, the basis for all price analytics."""
    return open_snapshot(spark, data_dir).bars


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, high, low, close and volume per symbol and week."""
    return bars.weekly_bars(open_snapshot(spark, data_dir).bars)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return, 20-bar moving average and volatility, and drawdown from the running peak close."""
    return bars.compute_price_features(open_snapshot(spark, data_dir).closes)


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspected stock splits and adjust closes so that splits are not mistaken for returns."""
    return splits.adjust_for_splits(open_snapshot(spark, data_dir).bars)


def closes_forward_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every symbol and trading day, with the age of each forward-filled value."""
    return trading_days.forward_fill_closes(open_snapshot(spark, data_dir).closes)


def price_gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to download to backfill each symbol's missing trading days."""
    return trading_days.build_refetch_plan(open_snapshot(spark, data_dir).closes)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta, alpha and correlation against the equal-weighted market."""
    return comovement.compute_market_beta(open_snapshot(spark, data_dir).returns)


def correlated_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated symbol pairs, which can provide proxies for stale marks or reveal concentration risk."""
    return comovement.find_correlated_pairs(open_snapshot(spark, data_dir).returns)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols linked by high correlation, for reporting exposure per group."""
    return comovement.find_comovement_groups(open_snapshot(spark, data_dir).returns)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the first principal component of all returns."""
    return comovement.compute_factor_loadings(open_snapshot(spark, data_dir).returns)
