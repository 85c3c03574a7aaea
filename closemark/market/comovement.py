"""Comovement analytics: market beta, return correlations and factor loadings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.market.trading_days import TradingCalendar
from closemark.operators.components import connected_components
from closemark.operators.lookup import Lookup
from closemark.operators.similarity import find_similar_pairs, build_similarity_edges
from closemark.operators.vectors import as_vectors, dot, gram_matrix, vector_sum
from closemark.scratch import materialize
from closemark.session import run_in_parallel, create_local_df

MIN_CORRELATION = 0.9


def compute_market_beta(returns: DataFrame, min_observations: int = 20) -> DataFrame:
    """Regress each symbol's returns on the market return, defined as the equal-weighted mean return per date."""
    returns = materialize(returns)
    market_lookup = Lookup(
        returns.groupBy("date").agg(F.avg("daily_return").alias("market")), ["date"]
    )
    moments = (
        market_lookup.attach(returns)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            F.avg("daily_return").alias("own_mean"),
            F.avg("market").alias("market_mean"),
            F.covar_pop("daily_return", "market").alias("covariance"),
            F.expr(
                "if(min(market) < max(market), var_pop(market), NULL) AS market_variance"
            ),
            F.expr(
                "if(min(daily_return) < max(daily_return), var_pop(daily_return), NULL) AS own_variance"
            ),
        )
        .filter(F.col("observations") >= min_observations)
    )
    return moments.withColumn(
        "beta", F.try_divide("covariance", "market_variance")
    ).selectExpr(
        "symbol",
        "observations",
        "beta",
        "own_mean - beta * market_mean AS alpha",
        "try_divide(covariance, sqrt(market_variance * own_variance)) AS correlation",
    )


def build_return_vectors(returns: DataFrame, min_observations: int = 60) -> DataFrame:
    """Build a mean-centered, L2-normalized return vector over all return dates for each symbol (``id``).

    The dot product of two vectors is the symbols' correlation. Missing returns are filled with 0. Symbols with
    too few returns or a constant series are dropped. Expects at most one return per symbol and day.
    """
    returns = materialize(returns)
    calendar = TradingCalendar(returns)
    n_days = calendar.length
    series = (
        calendar.number(returns, "date", "day")
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("day", "daily_return")).alias("points"))
        .filter(F.size("points") >= min_observations)
    )

    def standardize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, values = (
                column.to_numpy() for column in batch["points"].flatten().flatten()
            )
            matrix = np.zeros((batch.num_rows, n_days))
            matrix[batch["points"].value_parent_indices().to_numpy(), days] = values
            is_valid = np.isfinite(matrix).all(axis=1) & (
                matrix.min(axis=1) < matrix.max(axis=1)
            )
            centered = matrix[is_valid] - matrix[is_valid].mean(axis=1, keepdims=True)
            unit_vectors = centered / np.linalg.norm(centered, axis=1, keepdims=True)
            yield pa.record_batch(
                {
                    "id": batch["symbol"].filter(is_valid),
                    "vector": as_vectors(unit_vectors),
                }
            )

    return materialize(
        series.mapInArrow(standardize, "id string, vector array<double>")
    )


def find_correlated_pairs(
    returns: DataFrame, min_correlation: float = MIN_CORRELATION
) -> DataFrame:
    """Find all symbol pairs with a return correlation of at least ``min_correlation``."""
    return find_similar_pairs(build_return_vectors(returns), min_correlation).toDF(
        "symbol_a", "symbol_b", "correlation"
    )


def find_comovement_groups(
    returns: DataFrame, min_correlation: float = MIN_CORRELATION
) -> DataFrame:
    """Group symbols into connected components of the correlation graph, each labeled by its first symbol."""
    vectors = build_return_vectors(returns)
    roots = connected_components(build_similarity_edges(vectors, min_correlation))
    members = vectors.join(roots, "id", "left").selectExpr(
        "id AS symbol", "coalesce(root, id) AS group_symbol"
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_symbol")).agg(
        F.count("*").alias("followers")
    )
    members_with_counts = Lookup(non_root_counts, ["group_symbol"]).attach(
        members, "left"
    )
    return members_with_counts.selectExpr(
        "symbol", "group_symbol", "coalesce(followers, 0) + 1 AS group_size"
    )


def compute_factor_loadings(returns: DataFrame) -> DataFrame:
    """Compute each symbol's correlation with the first principal component of all standardized returns.

    The component is a time series, so it is computed from a dates-by-dates Gram matrix whose size does not
    depend on the number of symbols.
    """
    spark = returns.sparkSession
    vectors = build_return_vectors(returns)
    gram, total = run_in_parallel(
        spark, lambda: gram_matrix(vectors), lambda: vector_sum(vectors)
    )
    if not gram.size:
        return create_local_df(
            spark, [], "symbol string, loading double, explained_share double"
        )
    variances, components = np.linalg.eigh(gram)
    factor = components[:, -1] if components[:, -1] @ total >= 0 else -components[:, -1]
    return vectors.select(
        F.col("id").alias("symbol"),
        dot(factor).alias("loading"),
        F.lit(float(variances[-1] / np.trace(gram))).alias("explained_share"),
    )
