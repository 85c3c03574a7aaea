"""Tests for the silver and gold layers on a synthetic dataset small enough to verify by hand."""

import pytest

from closemark.layers import bronze, gold, reports, silver
from closemark.operators.rules import Rule
from closemark.quality import completeness
from tests.builders import (
    NAN,
    make_bar,
    checked,
    day,
    load_time,
    raw_prices,
    raw_trades,
    ticket,
)
from tests.helpers import assert_same_rows, collect_rows

BARS = [
    make_bar("AAA.US", 5, 100.0),
    make_bar("AAA.US", 6, 102.0),
    make_bar("AAA.US", 9, 105.0),
    make_bar("AAA.US", 10, None),
    make_bar("BBB.US", 6, 50.0),
    make_bar("CCC.US", 6, None),
]
TICKETS = [
    ticket("T1", 1),
    ticket("T1", 2, qty="20", price="98"),
    ticket("T2", 1, side="SELL", qty="5", price="104", trade_ts="2026-03-07 10:00:00"),
    ticket(
        "T2", 2, side="SELL", qty="abc", price="104", trade_ts="2026-03-07 10:00:00"
    ),
    ticket("T3", symbol="BBB.US", qty="4", price="49", book="B"),
    ticket("T4", price="100", trade_ts="2026-03-10 10:00:00", book="B"),
    ticket(
        "T5",
        symbol="CCC.US",
        qty="1",
        price="10",
        trade_ts="2026-03-06 10:00:00",
        book="B",
    ),
    ticket("T6", price=None, trade_ts="2026-03-09 10:00:00", book="B"),
    ticket("T7", side=None, qty="3", price="-1.00"),
    ticket(
        None,
        None,
        symbol="ZZZZ.US",
        side="garbage",
        qty="0",
        price="$50",
        trade_ts="not-a-date",
    ),
]


@pytest.fixture
def example(spark):
    return checked(spark, TICKETS, BARS)


def test_quarantine_lists_all_reasons_in_rule_order(example):
    all_reasons = (
        "null_or_empty_trade_id; null_version; non_numeric_price; non_parseable_trade_ts; non_positive_qty; "
        "invalid_side; unknown_symbol"
    )
    assert_same_rows(
        silver.get_quarantined_trades(example).select("trade_id", "rejection_reason"),
        [
            ("T2", "non_numeric_qty"),
            ("T7", "non_positive_price; invalid_side"),
            (None, all_reasons),
        ],
    )


def test_pnl_uses_latest_close_as_of_trade_date(spark, example):
    pnl_df = gold.trade_pnl(
        silver.clean_trades(example), silver.usable_prices(raw_prices(spark, BARS))
    )
    assert_same_rows(
        pnl_df.select("trade_id", "close_date", "pnl"),
        [
            ("T1", day(5), 40.0),
            ("T2", day(6), 10.0),
            ("T3", None, None),
            ("T4", day(9), 50.0),
            ("T5", None, None),
            ("T6", day(9), None),
        ],
    )


def test_positions_aggregate_buys_and_sells(example):
    positions_df = reports.list_positions(gold.positions(silver.clean_trades(example)))
    assert collect_rows(positions_df) == [
        (1, "A", "AAA.US", 15, 25, 99.2, 2),
        (2, "B", "AAA.US", 20, 20, 50.0, 2),
        (3, "B", "BBB.US", 4, 4, 49.0, 1),
        (4, "B", "CCC.US", 1, 1, 10.0, 1),
    ]


def test_version_ties_are_broken_by_ingestion_time_then_lexicographic_order(spark):
    tickets = [
        ticket(qty="99", loaded=1),
        ticket(qty="10", loaded=2),
        ticket(qty="9", loaded=2),
        ticket(version=0),
    ]
    assert collect_rows(silver.clean_trades(checked(spark, tickets)).select("qty")) == [
        (9,)
    ]


def test_edge_case_values_pass_validation_but_fail_completeness_checks(spark):
    tickets = [
        ticket(" ", -1, qty=None, trade_ts=None, book=None),
        ticket("T2", 0, price="NaN"),
    ]
    clean_df = silver.clean_trades(checked(spark, tickets))
    assert_same_rows(
        clean_df.select("trade_id", "qty", "price"),
        [(" ", None, 99.0), ("T2", 10, NAN)],
    )
    assert completeness.complete_trades(clean_df).isEmpty()
    assert_same_rows(
        completeness.find_incomplete_trades(clean_df).select("hold_reason"),
        [("missing_qty; missing_trade_ts",), ("non_finite_price",)],
    )


def test_validation_applies_custom_rules(spark):
    rules = [*silver.TRADE_RULES, Rule("oversized", "qty_cast > 1000")]
    known_symbols = silver.known_symbols(raw_prices(spark, BARS))
    result = silver.validate_trades(
        raw_trades(spark, [ticket(qty="5000", side="?")]), known_symbols, rules
    )
    assert collect_rows(result.select("rejection_reason")) == [
        ("invalid_side; oversized",)
    ]


@pytest.mark.parametrize(
    "needs_tickers", [silver.known_symbols, reports.price_date_range]
)
def test_prices_without_tickers_raise_error(spark, needs_tickers):
    with pytest.raises(bronze.NoTickersError):
        needs_tickers(raw_prices(spark, [make_bar(""), make_bar(None)]))


def test_price_deduplication_prefers_latest_window_end_even_with_null_close(spark):
    duplicate_bars = [
        make_bar(close=None, _source_file="AAA.US_20250101_20260310.csv"),
        make_bar(close=7.0, _source_file="AAA.US_20260301_20260309.csv"),
    ]
    incoming_df = bronze.incoming_prices(
        raw_prices(spark, duplicate_bars), load_time(30)
    )
    assert collect_rows(incoming_df.select("close", "_ingested_at")) == [
        (None, load_time(30))
    ]


def test_empty_table_profile_is_all_zeros(spark):
    assert collect_rows(reports.raw_trades_profile(raw_trades(spark, []))) == [(0,) * 7]
