"""Position history: end-of-day positions, point-in-time positions and mark-to-market valuations.

Trades are pre-aggregated by day or month, so every window partition has at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closemark.functions.dates import utc_date
from closemark.layers import gold, silver
from closemark.layers.gold import POSITION_KEY, POSITION_TOTALS
from closemark.market.bars import symbol_date_window
from closemark.operators.lookup import Lookup
from closemark.operators.ranking import deduplicate_by_precedence


def end_of_day_positions(trades: DataFrame) -> DataFrame:
    """Return each position at the end of every day it traded. Each row is valid until ``next_trade_date``."""
    return _compute_holdings(trades).drop("net_cost")


def mark_to_market(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Value every position at every close of its symbol and aggregate by book and date.

    A position's gain is its market value minus its net cost. ``day_pnl`` is the change in gain since the
    symbol's previous close, so a trade on a day without a bar is included at the next close.
    """
    return _compute_daily_valuations(trades, closes).drop("carry_pnl")


def explain_pnl(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Split the ``day_pnl`` of :func:`mark_to_market` into carry and trading components.

    ``carry_pnl`` is the effect of the close-to-close price change on positions held at the previous close.
    ``trading_pnl`` is the remainder: trades since then, marked at the current close against their trade prices.
    """
    valuations = _compute_daily_valuations(trades, closes)
    return valuations.selectExpr(
        "book", "date", "carry_pnl", "day_pnl - carry_pnl AS trading_pnl", "day_pnl"
    )


def positions_as_known(raw_trades: DataFrame, known_symbols: Lookup) -> DataFrame:
    """Return point-in-time positions at each month end, excluding corrections ingested later.

    History is read once, not once per month. A row is effective from its ingestion month until the first
    month in which a row with higher precedence was ingested.
    """
    trades_with_month = raw_trades.withColumn(
        "month_end", F.last_day(utc_date("_ingested_at"))
    )
    valid_trades = silver.filter_valid_rows(
        silver.validate_trades(trades_with_month, known_symbols)
    )
    monthly_versions = deduplicate_by_precedence(
        valid_trades, ["trade_id", "month_end"], silver.VERSION_PRECEDENCE
    )
    higher_precedence_window = (
        Window.partitionBy("trade_id")
        .orderBy(F.desc("version"), F.desc("month_end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version_intervals = silver.to_clean_trade_schema(
        monthly_versions, "month_end"
    ).withColumn("replaced_on", F.min("month_end").over(higher_precedence_window))
    totals = gold.aggregate_positions(
        version_intervals, [*POSITION_KEY, "month_end", "replaced_on"]
    )
    effective_months = _month_ends_between(
        trades_with_month, F.col("month_end"), F.col("replaced_on")
    )
    return gold.with_average_price(
        totals.withColumn("known_on", F.explode(effective_months))
        .groupBy("known_on", *POSITION_KEY)
        .agg(*(F.sum(name).alias(name) for name in POSITION_TOTALS))
    )


def _compute_daily_valuations(trades: DataFrame, closes: DataFrame) -> DataFrame:
    lead_cols = {
        f"next_{name}": F.lead(name).over(symbol_date_window())
        for name in ("date", "close")
    }
    closes_by_month = Lookup(
        closes.withColumns({**lead_cols, "month_end": F.last_day("date")}),
        ["symbol", "month_end"],
    )
    # With the month in the join key, a holding is only compared with the bars of the months it spans.
    holding_months = _month_ends_between(
        closes_by_month.rows, F.col("trade_date"), F.last_day("next_trade_date") + 1
    )
    valuations = closes_by_month.attach(
        _compute_holdings(trades).withColumn("month_end", F.explode(holding_months))
    ).filter(
        "date >= trade_date AND (next_trade_date IS NULL OR date < next_trade_date)"
    )
    totals = valuations.groupBy("book", "date", "next_date").agg(
        F.expr("count_if(net_qty <> 0) AS open_positions"),
        F.expr("sum(net_qty * close) AS market_value"),
        F.expr("sum(net_qty * close - net_cost) AS gain"),
        F.expr("sum(net_qty * (next_close - close)) AS carry"),
    )
    # Book each gain on its own date and reverse it at the next close, so the entries sum to the daily change.
    entries = totals.selectExpr(
        "book",
        "stack(2, date, open_positions, market_value, gain, 0D, next_date, 0L, 0D, -gain, carry)"
        " AS (date, open_positions, market_value, day_pnl, carry_pnl)",
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in entries.drop("book", "date").columns
    )
    return entries.filter("date IS NOT NULL").groupBy("book", "date").agg(*sum_exprs)


def _compute_holdings(trades: DataFrame) -> DataFrame:
    daily_totals = trades.groupBy(*POSITION_KEY, "trade_date").agg(
        F.expr("sum(greatest(signed_qty, 0)) AS bought_qty"),
        F.expr("sum(greatest(-signed_qty, 0)) AS sold_qty"),
        F.expr("sum(signed_qty * price) AS paid"),
    )
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("trade_date")
    cumulative_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_totals.withColumns(
        {
            "net_qty": F.sum(F.col("bought_qty") - F.col("sold_qty")).over(
                cumulative_window
            ),
            "net_cost": F.sum("paid").over(cumulative_window),
            "next_trade_date": F.lead("trade_date").over(position_window),
        }
    ).drop("paid")


def _month_ends_between(df: DataFrame, start: Column, stop: Column) -> Column:
    """Return the distinct ``month_end`` dates of ``df`` in ``[start, stop)``. A null ``stop`` means no upper bound.

    There are at most twelve per year regardless of the size of ``df``, so they are collected into a plan literal.
    """
    epoch_days = sorted(
        day for (day,) in df.select(F.unix_date("month_end")).distinct().collect()
    )
    month_ends = F.transform(
        F.lit(epoch_days).cast("array<int>"), lambda day: F.date_from_unix_date(day)
    )
    return F.filter(
        month_ends,
        lambda month_end: (month_end >= start) & (stop.isNull() | (month_end < stop)),
    )
