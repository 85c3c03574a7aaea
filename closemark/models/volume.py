"""Daily volume forecasts, for liquidity planning and for detecting implausible bars.

A single linear model is fitted across all symbols. It predicts the deviation of a bar's log volume from the
symbol's expanding mean, using recent deviations and the day of the week as features.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closemark.market.bars import symbol_date_window
from closemark.scratch import materialize

MIN_HISTORY_BARS = 5

_LOOKBACK_WINDOWS = (1, 2, 5, 20)


def forecast_volume(bars: DataFrame, cutoff: date) -> DataFrame:
    """Train on the bars before ``cutoff`` and forecast each remaining bar from the bars preceding it.

    If there is no training data, the forecast falls back to the symbol's expanding mean.
    """
    features_df = materialize(_with_lag_features(bars))
    training = features_df.filter(F.col("date") < cutoff)
    scoring_df = features_df.filter(F.col("date") >= cutoff)
    if training.isEmpty():
        scoring_df = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        scoring_df = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(training)
            .transform(scoring_df)
        )
    # Round for reproducibility: partial sums are merged in any order, so the last digits vary between fits.
    predicted = F.round(F.col("usual") + F.col("prediction"), 6).alias(
        "predicted_log_volume"
    )
    return scoring_df.select(
        "symbol", "date", "log_volume", "previous_log_volume", predicted
    )


def _with_lag_features(bars: DataFrame) -> DataFrame:
    def trailing_mean(frame_start: int) -> Column:
        return F.avg("log_volume").over(
            symbol_date_window().rowsBetween(frame_start, -1)
        )

    expanding_mean = trailing_mean(Window.unboundedPreceding)
    rolling_deviations = [
        trailing_mean(-lookback) - expanding_mean for lookback in _LOOKBACK_WINDOWS
    ]
    weekday_indicators = [(F.weekday("date") == day).cast("double") for day in range(4)]
    return (
        bars.filter("volume > 0")
        .select("symbol", "date", F.log("volume").alias("log_volume"))
        .withColumns(
            {
                "bar_number": F.row_number().over(symbol_date_window()),
                "previous_log_volume": F.lag("log_volume").over(symbol_date_window()),
                "usual": expanding_mean,
                "label": F.col("log_volume") - expanding_mean,
                "features": F.array(*rolling_deviations, *weekday_indicators),
            }
        )
        .filter(F.col("bar_number") > MIN_HISTORY_BARS)
        .withColumn("features", array_to_vector(F.col("features")))
    )
