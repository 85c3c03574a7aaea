"""Trade P&L attribution. All functions take rows from the gold P&L table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closemark.functions.numbers import is_finite, sum_or_zero
from closemark.operators.ranking import top_n_per_group


def compute_daily_pnl_by_book(pnl: DataFrame) -> DataFrame:
    """Compute daily P&L, cumulative P&L and drawdown per book. The peak used for drawdown is floored at zero."""
    finite_pnl = F.when(is_finite("pnl"), F.col("pnl"))
    daily_totals = pnl.groupBy("book", "trade_date").agg(
        F.count("*").alias("trades"),
        F.count_if(finite_pnl.isNull()).alias("trades_without_pnl"),
        sum_or_zero(finite_pnl).alias("pnl"),
    )
    cumulative_window = (
        Window.partitionBy("book")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak = F.greatest(F.max("cumulative_pnl").over(cumulative_window), F.lit(0.0))
    return (
        daily_totals.filter("trade_date IS NOT NULL")
        .withColumn("cumulative_pnl", F.sum("pnl").over(cumulative_window))
        .withColumn("drawdown", peak - F.col("cumulative_pnl"))
    )


def rollup(pnl: DataFrame) -> DataFrame:
    """Aggregate P&L by month, book and symbol, with subtotals. ``grain`` distinguishes a subtotal from a null book."""
    group_cols = ["trade_month", "book", "symbol"]
    symbol_totals = (
        pnl.filter(is_finite("pnl"))
        .withColumn("trade_month", F.trunc("trade_date", "month"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("trades"),
            F.expr("count_if(pnl > 0) AS winning_trades"),
            F.sum("qty").alias("gross_qty"),
            F.sum("pnl").alias("pnl"),
        )
    )
    # Roll up the pre-aggregated totals to avoid expanding every trade once per grouping set.
    sum_exprs = [
        sum_or_zero(name).alias(name)
        for name in symbol_totals.drop(*group_cols).columns
    ]
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'symbol' WHEN 1 THEN 'book' ELSE 'month' END AS grain"
    )
    subtotals = symbol_totals.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(grain, *sum_exprs)
    # Compute the grand total separately because a grouping set returns no row for empty input.
    grand_total = symbol_totals.agg(F.lit("total").alias("grain"), *sum_exprs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *symbol_totals.columns
    )


def get_top_trades(pnl: DataFrame, n: int = 5) -> DataFrame:
    """Return each book's top ``n`` gains and top ``n`` losses. Ties at four decimals are broken by trade id."""
    nonzero_pnl = pnl.filter(is_finite("pnl") & (F.col("pnl") != 0))
    pnl_with_direction = nonzero_pnl.withColumn(
        "direction", F.expr("if(pnl > 0, 'gain', 'loss')")
    )
    order_by = [F.round(F.abs("pnl"), 4).desc(), "trade_id"]
    top_trades = top_n_per_group(
        pnl_with_direction, ["book", "direction"], order_by, n, "place"
    )
    return top_trades.select(
        "book", "direction", "place", "trade_id", "symbol", "trade_date", "pnl"
    )


def compute_pnl_quantiles_by_book(pnl: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p1, p50 and p99 of each book's finite trade P&L, with relative rank error at most 1 / ``accuracy``."""
    probabilities = {"pnl_p01": 0.01, "pnl_p50": 0.5, "pnl_p99": 0.99}
    estimates = F.percentile_approx("pnl", list(probabilities.values()), accuracy)
    quantiles = (
        estimates[index].alias(name) for index, name in enumerate(probabilities)
    )
    return (
        pnl.filter(is_finite("pnl"))
        .groupBy("book")
        .agg(F.count("*").alias("trades"), *quantiles)
    )
