"""Entry points that fit each model on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closemark.models import (
    anomalies,
    correction_risk,
    segments,
    tolerance,
    volatility,
    volume,
)
from closemark.snapshot import open_snapshot

# Predictive models train on data before this date and score data on or after it.
DEFAULT_CUTOFF = date(2025, 11, 1)


def price_tolerance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's normal range of trade prices relative to the close, excluding outliers."""
    snapshot = open_snapshot(spark, data_dir)
    return tolerance.compute_price_bands(snapshot.complete_trades, snapshot.closes)


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trade is for its book in size, price, symbol and time."""
    snapshot = open_snapshot(spark, data_dir)
    return anomalies.score_trades(snapshot.complete_trades, snapshot.closes)


def correction_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the correction probability and actual label of each first-version ticket on or after the cutoff."""
    snapshot = open_snapshot(spark, data_dir)
    tickets = correction_risk.label_tickets(snapshot.raw_trades, snapshot.known_symbols)
    return correction_risk.predict_correction_risk(tickets, snapshot.closes, cutoff)


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the one-day-ahead forecast and actual log volume of each bar on or after the cutoff."""
    return volume.forecast_volume(open_snapshot(spark, data_dir).bars, cutoff)


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by volatility and turnover."""
    return segments.segment_symbols(
        segments.build_symbol_features(open_snapshot(spark, data_dir).bars)
    )


def volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a conditional variance model per symbol and forecast next-day volatility."""
    return volatility.fit_volatility(open_snapshot(spark, data_dir).returns)
