"""Tests that an incremental refresh matches a full rebuild and does not rewrite unaffected data."""

from pathlib import Path

from closemark.layers import bronze, gold, silver, tables
from closemark.layers.tables import GOLD_PNL, GOLD_POSITIONS
from closemark.operators.merge import upsert
from closemark.plans.daily_job import run_daily
from closemark.plans.refresh_job import (
    compute_load_impact,
    rebuild,
    refresh_after_prices,
    refresh_gold,
)
from closemark.quality.load_preview import BronzeRows
from tests.builders import (
    make_bar,
    day,
    load_time,
    raw_prices,
    raw_trades,
    ticket,
    make_window_csv,
)
from tests.helpers import assert_same_rows, stop_before_publishing


def recompute_gold_tables(bronze_rows: BronzeRows):
    clean_trades = silver.clean_trades(
        silver.validate_trades(
            bronze_rows.trades, silver.known_symbols(bronze_rows.prices)
        )
    )
    return {
        GOLD_PNL: gold.trade_pnl(
            clean_trades, silver.usable_prices(bronze_rows.prices)
        ),
        GOLD_POSITIONS: gold.positions(clean_trades),
    }


def store(deployment, bronze_rows: BronzeRows):
    deployment.table(tables.BRONZE_TRADES).upsert(bronze_rows.trades, bronze.TRADE_KEY)
    deployment.table(tables.BRONZE_PRICES).upsert(bronze_rows.prices, bronze.PRICE_KEY)


def test_refresh_applies_each_change_type_exactly_once(spark, deployment, either_scale):
    existing_tickets = [
        ticket("resent"),
        ticket("rebooked", book="OLD"),
        ticket("spoiled", book="GONE"),
        ticket("released", symbol="NEW.US"),
        ticket("revised", trade_ts="2026-03-09"),
        ticket("wiped", trade_ts="2026-03-12"),
        ticket("overtaken", trade_ts="2026-04-20"),
    ]
    existing = BronzeRows(
        raw_trades(spark, existing_tickets),
        raw_prices(spark, [make_bar(on=5), make_bar(on=9), make_bar(on=11)]),
    )
    new_tickets = [
        ticket("resent"),
        ticket("rebooked", 2, book=None),
        ticket("spoiled", qty="?"),
        ticket("new"),
    ]
    new_bars = [
        make_bar("NEW.US", 1, 90.0),
        make_bar(on=9, close=101.0),
        make_bar(on=11, close=None),
        make_bar(on=40, close=110.0),
    ]
    incoming = BronzeRows(raw_trades(spark, new_tickets), raw_prices(spark, new_bars))
    merged = BronzeRows(
        *map(upsert, existing, incoming, [bronze.TRADE_KEY, bronze.PRICE_KEY])
    )
    store(deployment, existing)
    rebuild(deployment, load_time(50))
    store(deployment, incoming)
    impact = compute_load_impact(deployment, incoming.prices, incoming.trades)

    for spec in (GOLD_POSITIONS, GOLD_PNL):
        with stop_before_publishing(spec):
            refresh_gold(deployment, impact, load_time(51))
    changes = refresh_gold(deployment, impact, load_time(51))

    assert_same_rows(
        changes.select("trade_id", "change_type", "old_pnl", "new_pnl"),
        [
            ("rebooked", "update", 10.0, 10.0),
            ("spoiled", "delete", 10.0, None),
            ("released", "insert", None, -90.0),
            ("new", "insert", None, 10.0),
            ("revised", "update", 10.0, 20.0),
            ("wiped", "update", 10.0, 20.0),
            ("overtaken", "update", 10.0, 110.0),
        ],
    )
    assert refresh_gold(deployment, impact, load_time(52)).isEmpty()
    for spec, expected in recompute_gold_tables(merged).items():
        assert_same_rows(deployment.read(spec), expected)
    unchanged = deployment.table(GOLD_PNL).read().filter("trade_id = 'resent'")
    assert_same_rows(unchanged.select("_gold_processed_at"), [(load_time(50),)])


def test_trade_correction_rewrites_only_affected_files_in_each_layer(spark, deployment):
    days = (5, 40, 70)
    valid_tickets = [
        ticket(
            f"T{day_num}-{n}", trade_ts=str(day(day_num)), loaded=day_num, book=f"B{n}"
        )
        for day_num in days
        for n in range(9)
    ]
    invalid_tickets = [
        ticket(f"bad {day_num}", qty="?", loaded=day_num) for day_num in days
    ]
    store(
        deployment,
        BronzeRows(
            raw_trades(spark, valid_tickets + invalid_tickets),
            raw_prices(spark, [make_bar(on=day_num) for day_num in days]),
        ),
    )
    Path(deployment.landing_folder, "AAA.US_20260301_20260509.csv").write_text(
        make_window_csv({70: 100})
    )
    run_daily(deployment, raw_trades(spark, []), run_time=load_time(71))
    files_before = {
        spec: set(deployment.table(spec).read().inputFiles())
        for spec in tables.DATA_TABLES
    }

    correction = ticket("T40-0", qty="11", trade_ts=str(day(40)), book="B0")
    run_daily(
        deployment,
        raw_trades(spark, [correction]),
        run_time=load_time(72),
        incremental=True,
    )
    for spec, files in files_before.items():
        rewritten = files - set(deployment.table(spec).read().inputFiles())
        assert len(files) >= 3 and len(rewritten) == (
            spec != tables.SILVER_QUARANTINE
        ), spec.name
    assert_same_rows(
        deployment.read(GOLD_POSITIONS).filter("book = 'B0'").select("net_qty"), [(31,)]
    )


def test_nulled_close_falls_back_to_months_old_close(spark, deployment):
    trades = raw_trades(spark, [ticket(trade_ts=str(day(200)))])
    store(
        deployment,
        BronzeRows(
            trades,
            raw_prices(
                spark,
                [
                    make_bar(on=day_num, close=float(day_num))
                    for day_num in (5, 50, 200)
                ],
            ),
        ),
    )
    rebuild(deployment, load_time(201))
    nulled_prices = raw_prices(spark, [make_bar(on=200, close=None)])
    deployment.table(tables.BRONZE_PRICES).upsert(nulled_prices, bronze.PRICE_KEY)
    refresh_after_prices(deployment, nulled_prices, load_time(202))
    assert_same_rows(
        deployment.read(GOLD_PNL).select("close_date", "close_price"), [(day(50), 50.0)]
    )
