"""Entry points that run the book analytics against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from closemark.market.bars import daily_returns
from closemark.market.comovement import find_comovement_groups
from closemark.portfolio import attribution, execution, history, realized, risk
from closemark.scratch import materialize
from closemark.snapshot import open_snapshot


def book_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's daily trade P&L, with its running total and drawdown."""
    return attribution.compute_daily_pnl_by_book(
        open_snapshot(spark, data_dir).trade_pnl
    )


def pnl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade P&L by month, book and symbol, with subtotals and the grand total."""
    return attribution.rollup(open_snapshot(spark, data_dir).trade_pnl)


def top_pnl_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's five largest gains and five largest losses."""
    return attribution.get_top_trades(open_snapshot(spark, data_dir).trade_pnl)


def approx_pnl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail quantiles of each book's trade P&L."""
    return attribution.compute_pnl_quantiles_by_book(
        open_snapshot(spark, data_dir).trade_pnl
    )


def end_of_day_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day net quantity per book and symbol for every day it traded."""
    return history.end_of_day_positions(open_snapshot(spark, data_dir).complete_trades)


def daily_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's daily market value and P&L, covering both carried positions and new trades."""
    snapshot = open_snapshot(spark, data_dir)
    return history.mark_to_market(snapshot.complete_trades, snapshot.closes)


def pnl_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each book's daily P&L into market moves on carried positions and P&L from new trades."""
    snapshot = open_snapshot(spark, data_dir)
    return history.explain_pnl(snapshot.complete_trades, snapshot.closes)


def positions_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time positions as they would have been reported at each month end."""
    snapshot = open_snapshot(spark, data_dir)
    return history.positions_as_known(snapshot.raw_trades, snapshot.known_symbols)


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots closed by FIFO matching of buys and sells, with their realised P&L."""
    return realized.match_fifo_lots(open_snapshot(spark, data_dir).complete_trades)


def fifo_open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots still open after FIFO matching, with their unrealised P&L."""
    snapshot = open_snapshot(spark, data_dir)
    return realized.compute_open_lots(snapshot.complete_trades, snapshot.closes)


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's cost basis and realised P&L under the average cost method."""
    return realized.compute_average_cost(open_snapshot(spark, data_dir).complete_trades)


def book_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's long and short exposure, total P&L and concentration at the latest closes."""
    snapshot = open_snapshot(spark, data_dir)
    return risk.compute_exposure(snapshot.complete_trades, snapshot.closes)


def group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's exposure per group of co-moving symbols, to reveal hidden concentration."""
    snapshot = open_snapshot(spark, data_dir)
    closes = materialize(snapshot.closes)
    return risk.compute_exposure_by_group(
        snapshot.complete_trades, closes, find_comovement_groups(daily_returns(closes))
    )


def offsetting_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols with offsetting positions across books and how much could be crossed internally."""
    snapshot = open_snapshot(spark, data_dir)
    return risk.offsets(snapshot.complete_trades, snapshot.closes)


def position_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days needed to unwind each open position at 10% of typical daily volume."""
    snapshot = open_snapshot(spark, data_dir)
    return risk.days_to_unwind(snapshot.complete_trades, snapshot.bars)


def book_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's one-day 95% value at risk and expected shortfall, based on historical returns."""
    snapshot = open_snapshot(spark, data_dir)
    return risk.value_at_risk(snapshot.complete_trades, snapshot.closes)


def execution_vs_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each book's execution prices with the VWAP across all books."""
    return execution.compare_to_vwap(open_snapshot(spark, data_dir).complete_trades)
