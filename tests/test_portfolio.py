"""Portfolio analytics tests on small, hand-verifiable trades, plus reconciliation between reports."""

from pyspark.sql import functions as F

from closemark.layers import silver
from closemark.market.bars import daily_bars, daily_closes
from closemark.market.splits import adjust_for_splits
from closemark.portfolio import history, realized, risk
from closemark.quality.completeness import complete_trades
from closemark.scratch import materialize
from closemark.snapshot import Snapshot
from tests.builders import make_bar, checked, day, frame, raw_prices, ticket
from tests.helpers import assert_same_rows, collect_rows


def make_trades(spark, *executions):
    """Build trades T1, T2, ... for a single position from (day, signed quantity, price) tuples."""
    tickets = [
        ticket(
            f"T{n}",
            side="BUY" if qty > 0 else "SELL",
            qty=str(abs(qty)),
            price=str(price),
            trade_ts=str(day(day_num)),
        )
        for n, (day_num, qty, price) in enumerate(executions, 1)
    ]
    return complete_trades(silver.clean_trades(checked(spark, tickets)))


def make_closes(spark, closes):
    return daily_closes(
        raw_prices(
            spark,
            [
                make_bar(on=day_num, close=float(close))
                for day_num, close in closes.items()
            ],
        )
    )


def test_pnl_when_position_flips_from_long_to_short(spark, either_scale):
    trades = make_trades(
        spark, (2, 10, 100), (3, 10, 110), (4, -15, 120), (5, -25, 90), (6, 5, 80)
    )
    assert_same_rows(
        realized.match_fifo_lots(trades).select(
            "buy_trade_id", "sell_trade_id", "matched_qty", "realized_pnl"
        ),
        [
            ("T1", "T3", 10, 200.0),
            ("T2", "T3", 5, 50.0),
            ("T2", "T4", 5, -100.0),
            ("T5", "T4", 5, 50.0),
        ],
    )
    open_lots = realized.compute_open_lots(trades, make_closes(spark, {9: 85}))
    assert_same_rows(
        open_lots.select("trade_id", "open_qty", "unrealized_pnl"), [("T4", -15, 75.0)]
    )
    assert_same_rows(
        realized.compute_average_cost(trades),
        [("A", "AAA.US", -15, 90.0, 15 * 15 - 5 * 15 + 5 * 10.0)],
    )


def test_average_cost_is_unchanged_by_a_sale_and_null_when_flat(spark):
    assert_same_rows(
        realized.compute_average_cost(
            make_trades(spark, (2, 10, 100), (3, -5, 130), (4, 15, 120))
        ),
        [("A", "AAA.US", 20, 115.0, 150.0)],
    )
    flat_position = realized.compute_average_cost(
        make_trades(spark, (2, 10, 100), (3, -10, 101))
    )
    assert_same_rows(flat_position, [("A", "AAA.US", 0, None, 10.0)])


def test_mark_to_market_rolls_weekend_trades_forward_and_excludes_trades_after_last_close(
    spark,
):
    trades = make_trades(spark, (6, 10, 99), (7, -10, 103), (50, 1, 1))
    assert_same_rows(
        history.mark_to_market(
            trades, make_closes(spark, {5: 98, 6: 100, 9: 105, 40: 200})
        ).drop("book"),
        [(day(6), 1, 1000.0, 10.0), (day(9), 0, 0.0, 30.0), (day(40), 0, 0.0, 0.0)],
    )


def test_value_at_risk_is_null_without_any_scenario(spark):
    result = risk.value_at_risk(
        make_trades(spark, (5, 10, 99)), make_closes(spark, {5: 100})
    )
    assert_same_rows(result, [("A", 0, None, None)])


def test_split_adjustment_ignores_single_bad_print(spark):
    bars = [
        make_bar(on=day_num, close=float(close))
        for day_num, close in enumerate([100, 102, 50, 101, 100, 51, 52], 1)
    ]
    adjusted = adjust_for_splits(daily_bars(raw_prices(spark, bars))).orderBy("date")
    expected = [
        (None, 50),
        (None, 51),
        (None, 25),
        (None, 50.5),
        (None, 50),
        (2, 51),
        (None, 52),
    ]
    assert collect_rows(adjusted.select("split_ratio", "adjusted_close")) == expected


def test_split_adjustment_detects_ratios_and_ignores_crashes_and_bad_prints(spark):
    closes = {
        "2 for 1": [100, 102, 51, 52],
        "10 for 1": [100, 103, 9.7, 9.9],
        "20 for 1": [200, 204, 10.1, 10.3],
        "3 for 2": [90, 91, 60, 61],
        "1 for 4": [10, 10.1, 40, 41],
        "crash": [100, 100, 22, 21],
        "rush": [100, 100, 50, 50],
        "bad print": [100, 100, 50, 100],
    }
    bars = [
        make_bar(
            symbol,
            day_num,
            float(close),
            volume=2_000 if (symbol, day_num) == ("rush", 3) else 100,
        )
        for symbol, series in closes.items()
        for day_num, close in enumerate(series, 1)
    ]
    adjusted = adjust_for_splits(daily_bars(raw_prices(spark, bars)))
    ratios = {
        "2 for 1": 2.0,
        "10 for 1": 10.0,
        "20 for 1": 20.0,
        "3 for 2": 1.5,
        "1 for 4": 0.25,
    }
    detected_splits = adjusted.select("symbol", "split_ratio", "date").dropna()
    assert_same_rows(detected_splits, [(*split, day(3)) for split in ratios.items()])
    first_closes = adjusted.filter(F.col("date") == day(1)).select(
        "symbol", "adjusted_close"
    )
    assert_same_rows(
        first_closes,
        [
            (symbol, series[0] / ratios.get(symbol, 1))
            for symbol, series in closes.items()
        ],
    )


def test_daily_pnl_is_attributed_to_carried_position_and_new_trades(spark):
    trades = make_trades(spark, (2, 10, 100), (3, -4, 108))
    closes = make_closes(spark, {2: 101, 3: 105})
    expected = [("A", day(2), 0.0, 10.0, 10.0), ("A", day(3), 10 * 4.0, 4 * 3.0, 52.0)]
    assert_same_rows(history.explain_pnl(trades, closes), expected)


def test_group_exposure_offsets_and_liquidity_for_two_books(spark):
    trade_rows = [
        ("A", "X", 30),
        ("A", "Y", -10),
        ("A", "Z", 5),
        ("B", "X", -20),
        ("B", "Y", 7),
        ("B", "Y", -7),
    ]
    trades = frame(
        spark, "book string, symbol string, signed_qty long", trade_rows
    ).withColumn("price", F.lit(1.0))
    price_rows = [
        make_bar("X", 4, 9.0, volume=50),
        make_bar("X", 5, 2.0, volume=150),
        make_bar("Y", 5, 3.0, volume=20),
        make_bar("Z", 5, 4.0),
    ]
    closes = daily_closes(raw_prices(spark, price_rows))
    bars = daily_bars(raw_prices(spark, price_rows))
    groups = frame(
        spark, "symbol string, group_symbol string", [("X", "X"), ("Y", "X")]
    )
    assert_same_rows(
        risk.compute_exposure_by_group(trades, closes, groups),
        [
            ("A", "X", 2, 30.0, 90.0),
            ("A", "Z", 1, 20.0, 20.0),
            ("B", "X", 1, -40.0, 40.0),
        ],
    )
    offsets = risk.offsets(trades, closes)[
        "symbol", "long_books", "short_books", "offset_qty", "offset_value"
    ]
    assert_same_rows(offsets, [("X", 1, 1, 20, 40.0)])
    assert_same_rows(
        risk.days_to_unwind(trades, bars).select("book", "symbol", "days_to_unwind"),
        [("A", "X", 3.0), ("A", "Y", 5.0), ("A", "Z", None), ("B", "X", 2.0)],
    )


def test_realized_and_unrealized_pnl_sum_to_total(spark, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    closes = materialize(snapshot.closes)
    trades = materialize(snapshot.complete_trades.join(closes, "symbol", "left_semi"))
    realized_pnl = realized.match_fifo_lots(trades).select("book", "realized_pnl")
    pnl_components = realized_pnl.union(
        realized.compute_open_lots(trades, closes).select("book", "unrealized_pnl")
    )
    totals = risk.compute_exposure(trades, closes).select("book", "total_pnl")
    assert_same_rows(
        pnl_components.groupBy("book").agg(F.sum("realized_pnl")), totals, absolute=1e-6
    )
