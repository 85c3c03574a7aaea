"""Tests that approximate aggregates are within their error bounds of the exact results."""

import math
from collections import defaultdict

from closemark.portfolio.queries import approx_pnl_quantiles
from closemark.quality.queries import approx_distinct_trades
from tests.helpers import collect_rows, run_sql, run_reference_sql


def test_approx_distinct_counts_are_within_error_bounds(spark, any_dir):
    trades_by_period = defaultdict(list)
    for trade_id, symbol, ingested_at in collect_rows(
        run_sql(any_dir, "SELECT trade_id, symbol, _ingested_at FROM trades_raw")
    ):
        for period in [
            ("day", ingested_at.date()),
            ("month", ingested_at.date().replace(day=1)),
            ("total", None),
        ]:
            trades_by_period[period].append((trade_id, symbol))

    estimates = collect_rows(approx_distinct_trades(spark, any_dir))
    assert len(estimates) == len(trades_by_period)
    for grain, start, row_count, *distinct_counts in estimates:
        assert row_count == len(trades_by_period[grain, start])
        for estimate, values in zip(
            distinct_counts, zip(*trades_by_period[grain, start])
        ):
            exact = len(set(values) - {None, ""})
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_pnl_quantiles_are_within_error_bounds(spark, any_dir):
    pnl_by_book = defaultdict(list)
    for book, pnl in collect_rows(
        run_reference_sql(any_dir, "gold_trade_pnl").select(["book", "pnl"])
    ):
        if pnl is not None and math.isfinite(pnl):
            pnl_by_book[book].append(pnl)

    estimates = collect_rows(approx_pnl_quantiles(spark, any_dir))
    assert len(estimates) == len(pnl_by_book)
    for book, trade_count, *quantiles in estimates:
        values = sorted(pnl_by_book[book])
        assert trade_count == len(values)
        for estimate, probability in zip(quantiles, [0.01, 0.5, 0.99]):
            low, high = (
                values[math.ceil((probability + error) * trade_count) - 1]
                for error in (-0.002, 0.002)
            )
            assert low <= estimate <= high
