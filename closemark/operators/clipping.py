"""Iterative sigma clipping per group.

Groups up to a size threshold are collected and clipped in a loop within a single task. Larger groups stay
distributed and need one aggregation per pass.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.operators.lookup import Lookup
from closemark.scratch import materialize
from closemark.session import HOT_KEY_MIN_ROWS

_SUMMARY_SCHEMA = "total bigint, kept bigint, passes int, low double, high double"


def sigma_clip(
    df: DataFrame, key: str, value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Drop values more than ``sigmas`` sample standard deviations from their group mean, until no outliers remain.

    Returns one row per group with its ``total`` and ``kept`` counts, the number of ``passes`` that dropped a value,
    and the final bounds ``low`` and ``high``. Dropped values stay excluded in later passes. Values must be finite.
    """
    if sigmas < 1:
        raise ValueError(
            "With less than one standard deviation, a pass could drop every value."
        )
    values = materialize(df.select(key, F.col(value_col).alias("_value")))
    group_sizes = values.groupBy(key).agg(F.count("*").alias("total"))
    large_groups = Lookup(
        group_sizes.filter(F.col("total") > HOT_KEY_MIN_ROWS.of(df.sparkSession)),
        [key],
        size=F.sum("total"),
    )
    if not large_groups.count:
        return _clip_with_udf(values, key, sigmas)
    small_group_summaries = _clip_with_udf(large_groups.missing(values), key, sigmas)
    return small_group_summaries.unionByName(
        _clip_by_aggregation(
            materialize(large_groups.matching(values)), large_groups, sigmas
        )
    )


def _clip_with_udf(values: DataFrame, key: str, sigmas: float) -> DataFrame:
    def summarize(group: np.ndarray) -> dict:
        inliers, passes = np.sort(group), 0
        while True:
            has_variance = inliers[0] < inliers[-1]
            mean, margin = (
                (inliers.mean(), sigmas * inliers.std(ddof=1))
                if has_variance
                else (inliers[0], 0.0)
            )
            is_outlier = np.abs(inliers - mean) > margin
            if not is_outlier.any():
                return dict(
                    total=len(group),
                    kept=len(inliers),
                    passes=passes,
                    low=mean - margin,
                    high=mean + margin,
                )
            inliers, passes = inliers[~is_outlier], passes + 1

    @F.arrow_udf(_SUMMARY_SCHEMA)
    def clip(groups: pa.Array) -> pa.Array:
        return pa.array([summarize(group.values.to_numpy()) for group in groups])

    groups = values.groupBy(key).agg(F.collect_list("_value").alias("_values"))
    return groups.select(key, clip("_values").alias("_summary")).select(
        key, "_summary.*"
    )


def _clip_by_aggregation(
    values: DataFrame, group_sizes: Lookup, sigmas: float
) -> DataFrame:
    """Clip with one aggregation per pass. A group's inliers form one interval, so only its bounds are carried forward."""
    keys = group_sizes.keys
    summaries = []
    scan_size = group_sizes.measured.size
    state = group_sizes.rows.selectExpr(
        "*",
        "0 AS passes",
        "double('-Infinity') AS floor",
        "double('Infinity') AS ceiling",
    )
    while (active_groups := Lookup(state, keys, size=F.sum("total"))).count:
        # Prune converged groups so that a few slow ones do not force a full scan on every pass.
        if active_groups.measured.size < scan_size / 2:
            values = materialize(active_groups.matching(values))
            scan_size = active_groups.measured.size
        inliers = active_groups.attach(values).filter(
            "_value BETWEEN floor AND ceiling"
        )
        stats = inliers.groupBy(*state.columns).agg(
            F.count("*").alias("kept"),
            F.min("_value").alias("smallest"),
            F.max("_value").alias("largest"),
            F.expr("if(min(_value) < max(_value), avg(_value), min(_value)) AS mean"),
            F.expr(
                f"if(min(_value) < max(_value), {sigmas}D * stddev_samp(_value), 0D) AS margin"
            ),
        )
        bounds = materialize(
            stats.selectExpr("*", "mean - margin AS low", "mean + margin AS high")
        )
        has_outliers = F.expr("NOT isnan(low) AND (smallest < low OR largest > high)")
        summaries.append(
            bounds.filter(~has_outliers).select(
                *keys, "total", "kept", "passes", "low", "high"
            )
        )
        state = bounds.filter(has_outliers).selectExpr(
            *keys,
            "total",
            "passes + 1 AS passes",
            "greatest(floor, low) AS floor",
            "least(ceiling, high) AS ceiling",
        )
    return reduce(DataFrame.union, summaries)
