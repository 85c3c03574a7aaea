"""Execution quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.operators.lookup import Lookup
from closemark.scratch import materialize


def compare_to_vwap(trades: DataFrame) -> DataFrame:
    """Compare each book's average price per symbol and side with the VWAP across all books on the same days.

    A ``price_ratio`` above 1 is bad for buys and good for sells.
    """
    join_keys = ["symbol", "trade_date"]
    daily_totals = materialize(
        trades.groupBy("book", "side", *join_keys).agg(
            F.sum("qty").alias("qty"), F.sum("notional").alias("notional")
        )
    )
    benchmarks = Lookup(
        daily_totals.groupBy(*join_keys).agg(
            F.expr("sum(notional) / sum(qty) AS benchmark")
        ),
        join_keys,
    )
    totals = (
        benchmarks.attach(daily_totals)
        .groupBy("book", "symbol", "side")
        .agg(
            F.sum("qty").alias("qty"),
            F.expr("sum(notional) / sum(qty) AS avg_price"),
            F.expr("sum(qty * benchmark) / sum(qty) AS benchmark_price"),
        )
    )
    return totals.withColumn(
        "price_ratio", F.try_divide("avg_price", "benchmark_price")
    )
