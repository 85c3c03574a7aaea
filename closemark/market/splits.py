"""Stock split detection using only price bars.

A price jump is classified as a split if it matches a common split ratio, persists across the adjacent bars, and lacks
the volume spike typical of a crash. A crash that matches a split ratio on normal volume is indistinguishable from a split.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closemark.market.bars import symbol_date_window

# New shares per old share in common splits. Their inverses are the reverse splits.
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 30, 40, 50, 100)

# Ratio tolerance in log space: a multiple of the symbol's median absolute daily move, clamped to these bounds.
_MEDIAN_MOVES = 5
_MIN_TOLERANCE = 0.02
_MAX_TOLERANCE = 0.07
# Volume above this multiple of the expected post-split volume counts as a spike.
_VOLUME_SPIKE_FACTOR = 4
_BASELINE_VOLUME_BARS = 20


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Adjust closes to the current share basis, with ``split_ratio`` (new shares per old share) on each split date."""
    symbol_window = Window.partitionBy("symbol")
    baseline_window = symbol_date_window().rowsBetween(-_BASELINE_VOLUME_BARS, -1)
    second_prev_close, prev_close, next_close = (
        F.lag("close", offset).over(symbol_date_window()) for offset in (2, 1, -1)
    )
    moves = bars.select(
        "symbol",
        "date",
        "close",
        (F.log(prev_close) - F.log("close")).alias("fall"),
        (F.log(second_prev_close) - F.log(next_close)).alias("lasting_fall"),
        F.exp(F.log("volume") - F.avg(F.log("volume")).over(baseline_window)).alias(
            "relative_volume"
        ),
    ).withColumns(
        {
            "ratio": _nearest_split_ratio(F.col("fall")),
            "median_move": F.median(F.abs("fall")).over(symbol_window),
        }
    )

    tolerance = F.least(
        F.greatest(_MEDIAN_MOVES * F.col("median_move"), F.lit(_MIN_TOLERANCE)),
        F.lit(_MAX_TOLERANCE),
    )
    matches_ratio = F.abs(F.col("fall") - F.log("ratio")) <= tolerance
    is_persistent = F.abs(F.col("lasting_fall") - F.log("ratio")) <= 2 * tolerance
    no_volume_spike = F.expr(
        f"(relative_volume > {_VOLUME_SPIKE_FACTOR} * greatest(ratio, 1)) IS NOT TRUE"
    )
    ratio = F.when(matches_ratio & is_persistent & no_volume_spike, F.col("ratio"))
    splits = moves.select("symbol", "date", "close", ratio.alias("split_ratio"))

    future_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = F.coalesce(
        F.product("split_ratio").over(future_window), F.lit(1)
    )
    return splits.withColumn("adjusted_close", F.col("close") / adjustment_factor)


def _nearest_split_ratio(log_drop: Column) -> Column:
    distances = (
        F.struct(F.abs(F.abs(log_drop) - F.log(F.lit(ratio))), F.lit(float(ratio)))
        for ratio in SPLIT_RATIOS
    )
    nearest = F.least(*distances)["col2"]
    return F.when(log_drop > 0, nearest).otherwise(1 / nearest)
