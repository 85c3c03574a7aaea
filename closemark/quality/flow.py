"""Volume, cardinality and symbol frequency metrics for raw trade tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.functions.dates import utc_date
from closemark.functions.numbers import sum_or_zero
from closemark.functions.text import is_non_empty
from closemark.sources.tables import Field, TableSpec

# 2^15 registers: at most 16 KB per sketch, with a standard error of about 0.6%.
SKETCH_PRECISION = 15

DAILY_SKETCHES = TableSpec(
    "audit",
    "daily_ticket_sketches",
    "A small mergeable summary of each load day, from which distinct counts of any period are estimated.",
    (
        Field("load_date", "date", "UTC date of the load."),
        Field("row_count", "bigint", "Rows loaded, repeats included."),
        Field(
            "trade_id_sketch",
            "binary",
            "HyperLogLog sketch of the non-empty trade ids.",
        ),
        Field(
            "symbol_sketch", "binary", "HyperLogLog sketch of the non-empty symbols."
        ),
    ),
)


def build_daily_sketches(raw_trades: DataFrame) -> DataFrame:
    """Build one ``DAILY_SKETCHES`` row per load date in ``raw_trades``."""

    def build_sketch(name: str) -> Column:
        return F.hll_sketch_agg(
            F.when(is_non_empty(name), F.col(name)), SKETCH_PRECISION
        ).alias(f"{name}_sketch")

    by_load_date = raw_trades.groupBy(utc_date("_ingested_at").alias("load_date"))
    return by_load_date.agg(
        F.count("*").alias("row_count"),
        build_sketch("trade_id"),
        build_sketch("symbol"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades and symbols per day, per month and overall, without scanning the raw tickets."""
    metrics = [
        sum_or_zero("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("trade_id_sketch")).alias(
            "distinct_trade_ids"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("symbol_sketch")).alias(
            "distinct_symbols"
        ),
    ]
    periods = "stack(2, 'day', load_date, 'month', trunc(load_date, 'month')) AS (grain, period_start)"
    by_period = (
        sketches.selectExpr("*", periods).groupBy("grain", "period_start").agg(*metrics)
    )
    return by_period.unionByName(
        sketches.agg(F.lit("total").alias("grain"), *metrics), allowMissingColumns=True
    )


def find_frequent_symbols(raw_trades: DataFrame, one_in_n_rows: int = 200) -> DataFrame:
    """Find symbols that account for at least ``1 / one_in_n_rows`` of the rows with a non-null symbol.

    Partial aggregation shuffles one count per symbol per task, which costs about the same as a sketch, so the
    counts are exact rather than estimated.
    """
    trades_with_symbol = raw_trades.filter("symbol IS NOT NULL")
    total_rows = trades_with_symbol.count()
    counts = trades_with_symbol.groupBy("symbol").agg(
        F.count("*").alias("estimated_rows")
    )
    heavy_hitters = counts.filter(F.col("estimated_rows") * one_in_n_rows >= total_rows)
    return heavy_hitters.withColumn("total_rows", F.lit(total_rows).cast("bigint"))
