"""Per-symbol tolerance bands around the close, as a basis for validating trade prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.operators.clipping import sigma_clip
from closemark.operators.lookup import Lookup


def compute_price_bands(
    trades: DataFrame, closes: DataFrame, min_trades: int = 10, sigmas: float = 3.0
) -> DataFrame:
    """Compute each symbol's tolerance band by sigma clipping the ratio of trade price to same-day close."""
    close_lookup = Lookup(
        closes.withColumnRenamed("date", "trade_date"), ["symbol", "trade_date"]
    )
    trades_with_close = close_lookup.attach(
        trades.select("symbol", "trade_date", "price")
    )
    bands = sigma_clip(
        trades_with_close.selectExpr("symbol", "price / close AS ratio"),
        "symbol",
        "ratio",
        sigmas,
    )
    return bands.filter(F.col("total") >= min_trades).selectExpr(
        "symbol",
        "total AS trades",
        "kept AS kept_trades",
        "passes AS clip_rounds",
        "low AS band_low",
        "high AS band_high",
    )
