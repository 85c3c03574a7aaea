"""Symbol segmentation by volatility and turnover, as a basis for limits and checks."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.numbers import is_finite
from closemark.market.bars import with_daily_return
from closemark.scratch import materialize
from closemark.session import run_in_parallel

_FEATURE_COLUMNS = ("log_volatility", "log_turnover")
_SYMBOLS_PER_TASK = 10_000
_KMEANS_RUNS = 3


def build_symbol_features(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute log volatility and log mean daily turnover for symbols with enough history for both."""
    return (
        with_daily_return(bars)
        .groupBy("symbol")
        .agg(
            F.expr("ln(stddev_samp(daily_return)) AS log_volatility"),
            F.expr("ln(avg(if(volume > 0, close * volume, NULL))) AS log_turnover"),
            F.expr(
                f"count(daily_return) >= {min_returns} AND min(daily_return) < max(daily_return) AS moves"
            ),
        )
        .filter(
            F.col("moves") & is_finite("log_volatility") & is_finite("log_turnover")
        )
        .drop("moves")
    )


def segment_symbols(
    features_df: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster standardised features with the best of several k-means runs, numbering segments from 1 by ascending volatility."""
    features_df = materialize(features_df)
    stat_exprs = [
        F.array(*map(agg_fn, _FEATURE_COLUMNS)) for agg_fn in (F.avg, F.stddev_pop)
    ]
    count, means, stddevs = features_df.agg(F.count("*"), *stat_exprs).first()
    if count == 0:
        return features_df.withColumn("segment", F.lit(1))

    # K-means initialisation samples by partition and row order, so make both depend only on the symbols.
    features_df = features_df.repartition(
        math.ceil(count / _SYMBOLS_PER_TASK), "symbol"
    ).sortWithinPartitions("symbol")
    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(_FEATURE_COLUMNS, means, stddevs)
    ]
    points = features_df.withColumn("features", array_to_vector(F.array(*scaled)))
    fit_jobs = (
        partial(
            KMeans(k=num_segments, seed=seed + n, maxIter=300, tol=1e-3).fit, points
        )
        for n in range(_KMEANS_RUNS)
    )
    model = min(
        run_in_parallel(features_df.sparkSession, *fit_jobs),
        key=lambda fit: round(fit.summary.trainingCost / count, 9),
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return model.transform(points).select(
        *features_df.columns, F.get(segment_ids, "prediction").alias("segment")
    )
