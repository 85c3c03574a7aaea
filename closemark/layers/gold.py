"""Gold: mark-to-market P&L per trade, and positions per book and symbol."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.operators.asof import asof_join

POSITION_KEY = ("book", "symbol")
POSITION_TOTALS = ("net_qty", "gross_qty", "notional", "trade_count")

# Validation accepts quantities up to the 64-bit limit, so totals use a wider type to avoid overflow.
QTY_TOTAL_TYPE = "decimal(38, 0)"


def signed_qty() -> Column:
    return F.expr("if(side = 'BUY', qty, -qty)")


def trade_pnl(trades: DataFrame, prices: DataFrame, stored: bool = False) -> DataFrame:
    """Mark each clean trade to its symbol's latest close on or before the trade date, with no staleness limit.

    Duplicate prices are resolved by latest ingestion time, then highest close. Trades without a mark are kept with
    null P&L. If ``stored`` is true, the trades may be scanned several times to reduce the shuffle.
    """
    return with_pnl(select_execution_columns(trades), prices, stored)


def select_execution_columns(trades: DataFrame) -> DataFrame:
    """Select the clean trade columns that the P&L table includes."""
    return trades.selectExpr(
        "trade_id",
        "book",
        "symbol",
        "side",
        "qty",
        "price AS trade_price",
        "trade_date",
    )


def with_pnl(
    executions: DataFrame, prices: DataFrame, stored: bool = False
) -> DataFrame:
    """Add the mark, signed quantity and P&L to rows that have the columns of :func:`select_execution_columns`."""
    closes = prices.selectExpr(
        "symbol", "date AS close_date", "close AS close_price", "_bronze_ingested_at"
    )
    precedence = ["_bronze_ingested_at", "close_price"]
    return (
        asof_join(
            executions,
            closes,
            ["symbol"],
            "trade_date",
            "close_date",
            precedence,
            ["close_price"],
            stored,
        )
        .withColumn("signed_qty", signed_qty())
        .withColumn("pnl", F.expr("(close_price - trade_price) * signed_qty"))
    )


def positions(trades: DataFrame) -> DataFrame:
    """Compute net and gross quantity, average price and trade count per book and symbol.

    The average combines buys and sells. A trade without a price contributes only to its denominator. A total
    quantity that overflows 64 bits becomes null instead of failing the job.
    """
    return with_average_price(aggregate_positions(trades, POSITION_KEY))


def aggregate_positions(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``POSITION_TOTALS`` per key. Unlike an average, they are additive and can be re-aggregated."""
    return trades.groupBy(*keys).agg(
        F.sum(signed_qty().cast(QTY_TOTAL_TYPE)).alias("net_qty"),
        F.sum(F.col("qty").cast(QTY_TOTAL_TYPE)).alias("gross_qty"),
        F.expr("sum(qty * price) AS notional"),
        F.count("*").alias("trade_count"),
    )


def with_average_price(totals: DataFrame) -> DataFrame:
    """Convert ``POSITION_TOTALS`` to the published columns, deriving ``avg_price`` from the notional."""
    keys = totals.drop(*POSITION_TOTALS).columns
    qty_exprs = (
        f"try_cast({name} AS bigint) AS {name}" for name in ("net_qty", "gross_qty")
    )
    return totals.selectExpr(
        *keys, *qty_exprs, "try_divide(notional, gross_qty) AS avg_price", "trade_count"
    )
