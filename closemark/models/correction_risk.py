"""Predict which first-version tickets will be corrected, so that their P&L can be treated as provisional.

The model is a logistic regression on ticket size and on historical correction rates by book, hour and
price distance from the close. Target encoding reduces each categorical feature to a single rate, so the
model stays small regardless of the number of books.
"""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.functions.dates import utc_hour_of_day
from closemark.layers import silver
from closemark.operators.asof import asof_join
from closemark.operators.lookup import Lookup
from closemark.quality.completeness import complete_trades
from closemark.scratch import materialize
from closemark.session import run_in_parallel

_CATEGORICAL_FEATURES = ("book", "hour", "price_distance")
# Pseudo-count of tickets used to smooth each category's rate towards the base rate.
_SMOOTHING_WEIGHT = 30


def label_tickets(raw_trades: DataFrame, known_symbols: Lookup) -> DataFrame:
    """Return complete, valid first versions, labelled ``corrected`` if the trade has any higher version."""
    first_versions = complete_trades(
        silver.clean_trades(
            silver.validate_trades(raw_trades.filter("version = 1"), known_symbols)
        )
    )
    corrections = (
        raw_trades.filter("version > 1")
        .selectExpr("trade_id", "true AS corrected")
        .distinct()
    )
    return first_versions.join(corrections, "trade_id", "left").fillna(
        {"corrected": False}
    )


def predict_correction_risk(
    tickets: DataFrame, closes: DataFrame, cutoff: date
) -> DataFrame:
    """Train on labelled tickets dated before ``cutoff`` and predict a correction ``probability`` for the rest."""
    features_df = materialize(_build_features(tickets, closes))
    training = features_df.filter(F.col("trade_date") < cutoff)
    scoring_df = features_df.filter(F.col("trade_date") >= cutoff)
    ticket_count, corrected_count = training.agg(
        F.count("*"), F.count_if("corrected")
    ).first()
    base_rate = (corrected_count + 0.5) / (ticket_count + 1)
    if corrected_count in (0, ticket_count):
        return scoring_df.select(
            "trade_id", "corrected", F.lit(base_rate).alias("probability")
        )

    count_lookups = run_in_parallel(
        tickets.sparkSession,
        *(partial(_history, training, name) for name in _CATEGORICAL_FEATURES),
    )
    features = [
        F.col("log_qty"),
        *(_encode_log_odds(name, base_rate) for name in _CATEGORICAL_FEATURES),
    ]

    def with_category_counts(df: DataFrame) -> DataFrame:
        for lookup in count_lookups:
            df = lookup.attach(df, "left")
        return df

    inputs = {
        "features": array_to_vector(F.array(*features)),
        "label": F.col("corrected").cast("double"),
    }
    model = LogisticRegression(regParam=1e-4).fit(
        with_category_counts(training).withColumns(inputs)
    )
    # Score from the coefficients: the model references the session, which is not serializable once it has observed metrics.
    margin = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        F.lit(model.intercept),
    )
    # Round for reproducibility: partial sums are merged in any order, so the last digits vary between fits.
    probability = F.round(1 / (1 + F.exp(-margin)), 6)
    return with_category_counts(scoring_df).select(
        "trade_id", "corrected", probability.alias("probability")
    )


def _build_features(tickets: DataFrame, closes: DataFrame) -> DataFrame:
    tickets_with_close = asof_join(tickets, closes, ["symbol"], "trade_date", "date")
    deviation_pct = 100 * F.abs(F.log("price") - F.log("close"))
    return tickets_with_close.select(
        "trade_id",
        "corrected",
        "trade_date",
        "book",
        F.log("qty").alias("log_qty"),
        F.floor(utc_hour_of_day("trade_ts")).alias("hour"),
        F.floor(F.log2(1 + deviation_pct)).alias("price_distance"),
    )


def _history(training: DataFrame, category: str) -> Lookup:
    counts = [
        F.count("*").alias(f"{category}_tickets"),
        F.count_if("corrected").alias(f"{category}_corrected"),
    ]
    return Lookup(training.groupBy(category).agg(*counts), [category])


def _encode_log_odds(category: str, base_rate: float) -> Column:
    ticket_count = F.col(f"{category}_tickets")
    corrected_count = F.col(f"{category}_corrected")
    rate = F.coalesce(
        (corrected_count + _SMOOTHING_WEIGHT * base_rate)
        / (ticket_count + _SMOOTHING_WEIGHT),
        F.lit(base_rate),
    )
    return F.log(rate / (1 - rate))
