"""A GARCH(1,1) model per symbol, with the long-run variance fixed at the mean squared return.

A symbol has at most one return per day, so its history is collected into a single row. Each task fits symbols
in vectorised batches: a coarse grid search over all allowed parameters, then refinement around the best point.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.session import SHUFFLE_PARTITIONS

MAX_PERSISTENCE = 0.99

_GRID_STEP = 0.05
_GRID_REFINEMENTS = 6
_SYMBOLS_PER_FIT = 128
_FIT_SCHEMA = (
    "symbol string, observations bigint, long_run_variance double, alpha double, beta double, "
    "log_likelihood double, next_volatility double"
)


def fit_volatility(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Return each symbol's fitted parameters, log-likelihood and next-day volatility forecast."""
    # Fitting is CPU-heavy relative to its input size, so fix the partition count to stop AQE from coalescing.
    repartitioned = returns.repartition(
        SHUFFLE_PARTITIONS.of(returns.sparkSession), "symbol"
    )
    series = repartitioned.groupBy("symbol").agg(
        F.expr(
            "sort_array(collect_list(struct(date, daily_return))).daily_return AS returns"
        ),
        F.expr("avg(daily_return * daily_return) AS long_run_variance"),
    )
    can_fit = f"size(returns) >= {min_returns} AND long_run_variance > 0 AND long_run_variance < double('Infinity')"
    return series.filter(can_fit).mapInArrow(_fit_batches, _FIT_SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SYMBOLS_PER_FIT):
            yield _fit_batch(batch.slice(start, _SYMBOLS_PER_FIT))


def _fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    lengths = batch["returns"].value_lengths().to_numpy().astype(np.int64)
    observed_mask = np.arange(lengths.max()) < lengths[:, None]
    squared_returns = np.zeros(observed_mask.shape)
    squared_returns[observed_mask] = batch["returns"].flatten().to_numpy() ** 2
    long_run_variance = batch["long_run_variance"].to_numpy()[:, None]

    def select_best_fit(alpha: np.ndarray, beta: np.ndarray) -> list[np.ndarray]:
        log_likelihood, variance = _run_garch_recursion(
            squared_returns, observed_mask, long_run_variance, alpha, beta
        )
        best_index = log_likelihood.argmax(axis=1)[:, None]
        candidates = np.broadcast_arrays(alpha, beta, log_likelihood, variance)
        return [np.take_along_axis(values, best_index, axis=1) for values in candidates]

    steps = int(MAX_PERSISTENCE / _GRID_STEP)
    grid = _GRID_STEP * np.array(
        [(a, b) for a in range(steps + 1) for b in range(steps + 1 - a)]
    )
    alpha, beta, log_likelihood, variance = select_best_fit(grid[:, 0], grid[:, 1])

    # The zero offset comes first, so ties keep the current parameters and refinement never worsens a fit.
    offsets = np.array([(a, b) for a in (0, -2, -1, 1, 2) for b in (0, -2, -1, 1, 2)])
    upper_bound = MAX_PERSISTENCE - 1e-12
    for level in range(1, _GRID_REFINEMENTS + 1):
        deltas = offsets * _GRID_STEP / 2**level
        alphas = np.clip(alpha + deltas[:, 0], 0, upper_bound)
        alpha, beta, log_likelihood, variance = select_best_fit(
            alphas, np.clip(beta + deltas[:, 1], 0, upper_bound - alphas)
        )

    return pa.record_batch(
        {
            "symbol": batch["symbol"],
            "observations": lengths,
            "long_run_variance": batch["long_run_variance"],
            "alpha": alpha.ravel(),
            "beta": beta.ravel(),
            "log_likelihood": log_likelihood.ravel(),
            "next_volatility": np.sqrt(variance).ravel(),
        }
    )


def _run_garch_recursion(
    squared_returns: np.ndarray,
    observed_mask: np.ndarray,
    long_run_variance: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and one-step-ahead variance per symbol (row) and candidate (column)."""
    omega = (1 - alpha - beta) * long_run_variance
    variance = np.broadcast_to(long_run_variance, omega.shape)
    loss = np.zeros(omega.shape)
    for squared_return, is_observed in zip(
        squared_returns.T[:, :, None], observed_mask.T[:, :, None]
    ):
        loss += is_observed * (np.log(variance) + squared_return / variance)
        variance = np.where(
            is_observed, omega + alpha * squared_return + beta * variance, variance
        )
    return -0.5 * loss, variance
