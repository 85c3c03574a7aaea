"""Anomaly scoring for trades that pass every validation rule but are atypical for their book.

Each trade gets four scores on a common scale, the negative log of the tail probability within its book:
3 means about one trade in 20, and 7 about one in 1,000. Size and price deviations are measured from
the book's median, which keeps the baseline robust to outliers.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closemark.functions.dates import utc_hour_of_day
from closemark.operators.asof import asof_join
from closemark.operators.lookup import Lookup
from closemark.scratch import materialize
from closemark.session import run_in_parallel

ANOMALY_FEATURES = ("size", "price", "symbol", "time")

# Per-feature and total score thresholds. Each has a false positive rate of about 1 in 2,000.
FEATURE_SCORE_THRESHOLD = 7.5
TOTAL_SCORE_THRESHOLD = 14.0

# Lower bound on the scale, so that tiny deviations are not flagged in books with near-zero variance.
_MIN_SCALE = {"size": 0.1, "price": 0.001}
# Width of the middle 80% of a Laplace distribution, in scale units.
_LAPLACE_INTERDECILE_RANGE = 2 * math.log(5)


def score_trades(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Return each complete trade with its four feature scores, their total, and the top-scoring feature.

    The price is compared with the latest close on or before the trade date. The deviation is scaled by the
    square root of time to allow for market drift since a stale close. With no close, the price score is 0.
    """
    features_df = materialize(
        asof_join(trades, closes, ["symbol"], "trade_date", "date").select(
            *("trade_id", "book", "symbol", "trade_ts", "qty", "price"),
            F.log("qty").alias("size_value"),
            F.expr(
                "(ln(price) - ln(close)) / sqrt(1 + datediff(trade_date, date)) AS price_value"
            ),
            F.when(
                F.weekday("trade_date") < 5, F.floor(utc_hour_of_day("trade_ts"))
            ).alias("weekday_hour"),
        )
    )
    profiles = run_in_parallel(
        trades.sparkSession,
        partial(_deciles, features_df),
        partial(_compute_rarity_scores, features_df, "symbol", "symbol_score"),
        partial(_compute_rarity_scores, features_df, "weekday_hour", "time_score"),
    )
    for profile in profiles:
        features_df = profile.attach(features_df)

    score_cols = [f"{feature}_score" for feature in ANOMALY_FEATURES]
    top_feature = F.greatest(
        *(
            F.expr(f"struct({feature}_score AS score, '{feature}' AS aspect)")
            for feature in ANOMALY_FEATURES
        )
    )
    return (
        features_df.withColumns(
            {f"{feature}_score": _scaled_deviation(feature) for feature in _MIN_SCALE}
        )
        .select("trade_id", "book", "symbol", "trade_ts", "qty", "price", *score_cols)
        .withColumns(
            {
                "anomaly_score": F.expr(" + ".join(score_cols)),
                "main_reason": top_feature["aspect"],
            }
        )
        .withColumn(
            "unusual",
            (top_feature["score"] >= FEATURE_SCORE_THRESHOLD)
            | (F.col("anomaly_score") >= TOTAL_SCORE_THRESHOLD),
        )
    )


def _deciles(described: DataFrame) -> Lookup:
    deciles = (
        F.percentile_approx(f"{feature}_value", [0.1, 0.5, 0.9]).alias(
            f"{feature}_deciles"
        )
        for feature in _MIN_SCALE
    )
    stat_exprs = [
        expr
        for feature, min_scale in _MIN_SCALE.items()
        for expr in (
            f"{feature}_deciles[1] AS {feature}_median",
            f"greatest(({feature}_deciles[2] - {feature}_deciles[0]) / {_LAPLACE_INTERDECILE_RANGE}D, {min_scale}D) AS {feature}_scale",
        )
    ]
    return Lookup(
        described.groupBy("book").agg(*deciles).selectExpr("book", *stat_exprs),
        ["book"],
    )


def _scaled_deviation(feature: str) -> Column:
    """Return the absolute deviation in scale units, which is the Laplace negative log tail probability."""
    return F.expr(
        f"coalesce(abs({feature}_value - {feature}_median) / {feature}_scale, 0D)"
    )


def _compute_rarity_scores(
    described: DataFrame, category: str, score_as: str
) -> Lookup:
    """Score each book and category by the share of the book's trades in equally or less frequent categories."""
    counts = materialize(
        described.groupBy("book", category).agg(F.count("*").alias("trades"))
    )
    # A book of n trades has fewer than sqrt(2n) distinct counts, which keeps the window partitions small.
    tiers = counts.groupBy("book", "trades").agg(F.sum("trades").alias("in_tier"))
    book_window = Window.partitionBy("book")
    score = F.log(
        F.sum("in_tier").over(book_window)
        / F.sum("in_tier").over(book_window.orderBy("trades"))
    )
    score_lookup = Lookup(
        tiers.select("book", "trades", score.alias(score_as)), ["book", "trades"]
    )
    return Lookup(score_lookup.attach(counts).drop("trades"), ["book", category])
