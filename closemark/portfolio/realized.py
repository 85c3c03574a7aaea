"""Realised P&L under the first-in first-out (FIFO) and average cost methods.

Both are usually implemented as a loop over a position's trades. Here they are expressed as running
totals, so that a heavily skewed position is still processed in parallel by many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closemark.layers.gold import POSITION_KEY
from closemark.market.bars import get_latest_closes
from closemark.operators.lookup import Lookup
from closemark.operators.running import (
    BLOCK_COLUMN,
    AddRunningFn,
    last_before,
    apply_per_group,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from closemark.scratch import materialize

EXECUTION_ORDER = ("trade_ts", "trade_id")


def match_fifo_lots(trades: DataFrame) -> DataFrame:
    """Return one row per matched buy/sell pair, matching the k-th unit bought with the k-th unit sold.

    Each trade covers a range of its side's cumulative quantity. Two ranges overlap exactly when one starts inside
    the other, so each trade only needs to check the most recently started range on the opposite side.
    """
    executions = trades.select(
        *POSITION_KEY, *EXECUTION_ORDER, "side", "qty", "price", "trade_date"
    )
    return apply_per_group(executions, POSITION_KEY, _match_lots)


def _match_lots(executions: DataFrame, add_running: AddRunningFn) -> DataFrame:
    qty_ranges = add_running(
        executions,
        [*POSITION_KEY, "side"],
        EXECUTION_ORDER,
        start=sum_before(F.col("qty")),
    )
    lots = qty_ranges.selectExpr(
        *POSITION_KEY,
        "side",
        "start",
        "struct(trade_id, price, trade_date, start + qty AS stop) AS lot",
    )
    is_buy, lot = F.col("side") == "BUY", F.col("lot")
    match_candidates = add_running(
        lots,
        POSITION_KEY,
        ["start", "side"],
        last_buy=last_before(F.when(is_buy, lot)),
        last_sell=last_before(F.when(~is_buy, lot)),
    )
    return (
        match_candidates.withColumn(
            "buy", F.when(is_buy, lot).otherwise(F.col("last_buy"))
        )
        .withColumn("sell", F.when(is_buy, F.col("last_sell")).otherwise(lot))
        .filter("buy.stop > start AND sell.stop > start")
        .withColumn("matched_qty", F.expr("least(buy.stop, sell.stop) - start"))
        .selectExpr(
            "buy.trade_id AS buy_trade_id",
            "sell.trade_id AS sell_trade_id",
            *POSITION_KEY,
            "matched_qty",
            "matched_qty * (sell.price - buy.price) AS realized_pnl",
            "greatest(buy.trade_date, sell.trade_date) AS closed_date",
        )
    )


def compute_open_lots(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Return each trade's quantity left unmatched by :func:`match_fifo_lots`, with unrealised P&L at the latest close.

    Under FIFO the most recent units stay open, so the net quantity is allocated to same-side trades, newest first.
    """
    executions = materialize(
        trades.select(
            *POSITION_KEY, *EXECUTION_ORDER, "signed_qty", "price", "trade_date"
        )
    )
    positions = executions.groupBy(*POSITION_KEY).agg(
        F.sum("signed_qty").alias("net_qty")
    )
    priced_positions = Lookup(get_latest_closes(closes), ["symbol"]).attach(
        positions, "left"
    )
    same_side_trades = (
        Lookup(priced_positions, POSITION_KEY)
        .attach(executions)
        .filter("sign(signed_qty) = sign(net_qty)")
    )
    return (
        with_running_aggregates(
            same_side_trades,
            POSITION_KEY,
            EXECUTION_ORDER,
            later=sum_after(F.abs("signed_qty")),
        )
        .filter("later < abs(net_qty)")
        .withColumn(
            "open_qty",
            F.expr(
                "least(abs(signed_qty), abs(net_qty) - later) * if(net_qty > 0, 1, -1)"
            ),
        )
        .withColumn("unrealized_pnl", F.expr("open_qty * (close - price)"))
        .select(
            "trade_id",
            *POSITION_KEY,
            "trade_date",
            "open_qty",
            "price",
            "unrealized_pnl",
        )
    )


def compute_average_cost(trades: DataFrame) -> DataFrame:
    """Compute each position's final quantity, average cost and realised P&L.

    Given the quantity held before it, each trade applies the affine update ``keep * cost + add`` to the average cost.
    These updates are composed first within each block of trades and then across blocks. Realised P&L is
    the cost basis of the remaining position minus the net amount paid.
    """
    executions = trades.select(*POSITION_KEY, *EXECUTION_ORDER, "signed_qty", "price")
    blocks = apply_per_group(executions, POSITION_KEY, _aggregate_cost_blocks)
    # The collected list is bounded: a position has at most one block per shuffle partition.
    sorted_blocks = F.sort_array(F.collect_list(F.struct(BLOCK_COLUMN, "keep", "add")))
    positions = blocks.groupBy(*POSITION_KEY).agg(
        F.aggregate(
            sorted_blocks,
            F.lit(0.0),
            lambda cost, block: block["keep"] * cost + block["add"],
        ).alias("cost"),
        F.sum("net_qty").alias("net_qty"),
        F.sum("paid").alias("paid"),
        F.bool_or("closed_any").alias("closed_any"),
    )
    return positions.selectExpr(
        *POSITION_KEY,
        "net_qty",
        "if(net_qty = 0, NULL, cost) AS avg_cost",
        "if(closed_any, net_qty * cost - paid, 0D) AS realized_pnl",
    )


def _aggregate_cost_blocks(
    executions: DataFrame, add_running: AddRunningFn
) -> DataFrame:
    """Reduce each block of trades to a single affine cost update and its totals."""
    trades_with_prior_qty = add_running(
        executions, POSITION_KEY, EXECUTION_ORDER, held=sum_before(F.col("signed_qty"))
    )
    # The trade's share of the resulting position: 0 if it only reduces the position, 1 if it flips its sign.
    weight = F.expr(
        "CASE WHEN sign(held + signed_qty) <> sign(signed_qty) THEN 0D"
        " ELSE least(signed_qty / (held + signed_qty), 1D) END"
    )
    weighted_trades = trades_with_prior_qty.withColumn("weight", weight).withColumn(
        "log_keep", F.expr("if(weight < 1, log1p(-weight), double('-Infinity'))")
    )
    later_trades_window = (
        Window.partitionBy(*POSITION_KEY, BLOCK_COLUMN)
        .orderBy(*map(F.desc, EXECUTION_ORDER))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weighted_trades.withColumn(
            "survives",
            F.exp(F.coalesce(F.sum("log_keep").over(later_trades_window), F.lit(0.0))),
        )
        .groupBy(*POSITION_KEY, BLOCK_COLUMN)
        .agg(
            F.expr("exp(sum(log_keep)) AS keep"),
            F.expr("sum(weight * price * survives) AS add"),
            F.sum("signed_qty").alias("net_qty"),
            F.expr("sum(signed_qty * price) AS paid"),
            F.expr("bool_or(sign(held) = -sign(signed_qty)) AS closed_any"),
        )
    )
