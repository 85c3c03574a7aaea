"""Exposure and risk metrics for each book's current positions, valued at the latest closes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.numbers import sum_or_zero
from closemark.layers.gold import POSITION_KEY
from closemark.market.bars import get_latest_closes, with_daily_return
from closemark.operators.lookup import Lookup
from closemark.operators.ranking import top_n_per_group
from closemark.scratch import materialize
from closemark.session import run_in_parallel


def compute_exposure(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute long and short value, total P&L and concentration per book. Unpriced symbols are only counted."""
    priced_positions = Lookup(get_latest_closes(closes), ["symbol"]).attach(
        _compute_net_positions(trades), "left"
    )
    market_value = F.col("net_qty") * F.col("close")
    return priced_positions.groupBy("book").agg(
        F.sum(F.greatest(market_value, F.lit(0.0))).alias("long_value"),
        F.sum(F.least(market_value, F.lit(0.0))).alias("short_value"),
        sum_or_zero(market_value - F.col("net_cost")).alias("total_pnl"),
        F.try_divide(F.max(F.abs(market_value)), F.sum(F.abs(market_value))).alias(
            "largest_share"
        ),
        F.count_if(F.isnull("close")).alias("unpriced_symbols"),
    )


def compute_exposure_by_group(
    trades: DataFrame, closes: DataFrame, groups: DataFrame
) -> DataFrame:
    """Aggregate each book's open, priced positions by ``group_symbol``. An ungrouped symbol is its own group."""
    latest_closes = get_latest_closes(closes).join(groups, "symbol", "left")
    closes_with_group = latest_closes.selectExpr(
        "symbol", "close", "coalesce(group_symbol, symbol) AS group_symbol"
    )
    return (
        Lookup(closes_with_group, ["symbol"])
        .attach(_compute_net_positions(trades).filter("net_qty <> 0"))
        .groupBy("book", "group_symbol")
        .agg(
            F.count("*").alias("symbols"),
            F.expr("sum(net_qty * close) AS net_value"),
            F.expr("sum(abs(net_qty) * close) AS gross_value"),
        )
    )


def offsets(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Find symbols held long in some books and short in others. ``offset_qty`` could be crossed internally."""
    symbol_totals = (
        _compute_net_positions(trades)
        .groupBy("symbol")
        .agg(
            F.expr("count_if(net_qty > 0) AS long_books"),
            F.expr("count_if(net_qty < 0) AS short_books"),
            F.sum("net_qty").alias("net_qty"),
            F.expr(
                "least(sum(greatest(net_qty, 0)), sum(greatest(-net_qty, 0))) AS offset_qty"
            ),
        )
    )
    priced_offsets = symbol_totals.filter("offset_qty > 0").join(
        get_latest_closes(closes), "symbol", "left"
    )
    return priced_offsets.withColumn("offset_value", F.expr("offset_qty * close")).drop(
        "close"
    )


def days_to_unwind(
    trades: DataFrame,
    bars: DataFrame,
    participation_rate: float = 0.1,
    lookback: int = 20,
) -> DataFrame:
    """Estimate the days needed to close each open position at a given fraction of average daily volume.

    The average uses the symbol's last ``lookback`` bars with positive volume. The estimate is null if there are none.
    """
    recent_bars = top_n_per_group(
        bars.filter("volume > 0"), ["symbol"], [F.desc("date")], lookback, "age"
    )
    volume_lookup = Lookup(
        recent_bars.groupBy("symbol").agg(F.avg("volume").alias("daily_volume")),
        ["symbol"],
    )
    positions = volume_lookup.attach(
        _compute_net_positions(trades).filter("net_qty <> 0").drop("net_cost"), "left"
    )
    return positions.withColumn(
        "days_to_unwind",
        F.abs("net_qty") / (F.col("daily_volume") * participation_rate),
    )


def value_at_risk(
    trades: DataFrame, closes: DataFrame, one_in_n_days: int = 20
) -> DataFrame:
    """Compute historical one-day value at risk and expected shortfall per book; 1 in 20 days is 95% confidence.

    Each date with at least one return is a scenario. Symbols with no return on that date are treated as unchanged.
    """
    history = materialize(with_daily_return(closes))
    returns = history.filter("daily_return IS NOT NULL").drop("close")
    moves = returns.join(get_latest_closes(history), "symbol").selectExpr(
        "symbol", "date", "close * daily_return AS move"
    )
    scenario_count, move_lookup = run_in_parallel(
        trades.sparkSession,
        returns.select("date").distinct().count,
        lambda: Lookup(moves, ["symbol"]),
    )
    tail_size = math.ceil(scenario_count / one_in_n_days)

    losses = (
        move_lookup.attach(_compute_net_positions(trades), "left")
        .groupBy("book", "date")
        .agg(F.expr("sum(-net_qty * move) AS loss"))
        .groupBy("book")
        .agg(F.collect_list("loss").alias("losses"))
    )
    # A book has at most one loss per date. Pad with zeros for scenarios where none of its symbols has a return.
    all_losses = F.concat(
        "losses", F.array_repeat(F.lit(0.0), scenario_count - F.size("losses"))
    )
    tail = F.slice(F.sort_array(all_losses, asc=False), 1, tail_size)
    return losses.select(
        "book",
        F.lit(scenario_count).cast("bigint").alias("scenarios"),
        F.array_min(tail).alias("value_at_risk"),
        F.try_divide(
            F.aggregate(tail, F.lit(0.0), lambda total, loss: total + loss),
            F.lit(tail_size),
        ).alias("expected_shortfall"),
    )


def _compute_net_positions(trades: DataFrame) -> DataFrame:
    return trades.groupBy(*POSITION_KEY).agg(
        F.sum("signed_qty").alias("net_qty"),
        F.expr("sum(signed_qty * price) AS net_cost"),
    )
