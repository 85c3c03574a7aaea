"""Data quality and audit report tests on small, hand-verifiable inputs."""

from pathlib import Path

from closemark.audit.reports import detect_run_drift
from closemark.layers import gold, silver
from closemark.quality import queries
from closemark.quality.prices import summarize_mark_lineage
from closemark.quality.quarantine import propose_repairs
from tests.builders import (
    make_bar,
    checked,
    day,
    frame,
    load_time,
    raw_prices,
    ticket,
    make_window_csv,
)
from tests.helpers import assert_same_rows


def test_price_file_report_classifies_each_invalid_file(spark, deployment):
    files = {
        "_AAA.US_20260301_20260309.csv": (make_window_csv({5: 1}), "hidden"),
        "misnamed.csv": (make_window_csv({5: 1}), "misnamed"),
        "BBB.US_20260301_20260309.csv": ("", "empty_body"),
        "CCC.US_20260301_20260309.csv": ("<html>", "not_csv"),
    }
    for name, (text, _) in files.items():
        Path(deployment.landing_folder, name).write_text(text)
    report = queries.price_file_report(spark, deployment.folder).select(
        "file_name", "verdict"
    )
    assert_same_rows(report, [(name, verdict) for name, (_, verdict) in files.items()])


def test_proposes_one_repair_per_trade_and_skips_superseded_versions(spark):
    tickets = [
        *[ticket("repeated", side="buy")] * 2,
        ticket("two versions", 1, qty="5.0"),
        ticket("two versions", 2, symbol=" aaa.us"),
        ticket("outdated", 1, side="sell"),
        ticket("outdated", 2),
        ticket("hopeless", qty="1,000"),
    ]
    validated_trades = checked(spark, tickets)
    known_symbols = silver.known_symbols(raw_prices(spark, [make_bar()]))
    proposals = propose_repairs(
        silver.get_quarantined_trades(validated_trades),
        silver.clean_trades(validated_trades),
        known_symbols,
    )
    assert_same_rows(
        proposals.select("trade_id", "version", "symbol", "side", "was_rejected_for"),
        [
            ("repeated", 1, "AAA.US", "BUY", "invalid_side"),
            ("two versions", 2, "AAA.US", "BUY", "unknown_symbol"),
        ],
    )


def test_mark_lineage_uses_source_file_of_latest_load(spark):
    old_load = {"_source_file": "old.csv"}
    new_load = {"_source_file": "new.csv", "loaded": 21}
    prices = raw_prices(
        spark,
        [
            make_bar(on=4, **old_load),
            make_bar(on=5, **old_load),
            make_bar(on=5, close=102.0, **new_load),
        ],
    )
    trades = silver.clean_trades(
        checked(
            spark,
            [
                ticket(f"T{day_num}", trade_ts=str(day(day_num)))
                for day_num in (3, 4, 5, 7)
            ],
        )
    )
    assert_same_rows(
        summarize_mark_lineage(
            gold.trade_pnl(trades, silver.usable_prices(prices)), prices
        ),
        [
            ("old.csv", 1, day(4), day(4), 1, 10.0),
            ("new.csv", 1, day(5), day(5), 2, 60.0),
        ],
    )


def test_run_drift_baseline_spans_page_boundaries(spark):
    counts = [(100, 10), (100, 10), (100, 10), (40, 9), (100, 5), (100, 21), (0, 0)]
    rows = [
        (str(n), "silver", "desk", load_time(n), *run_counts)
        for n, run_counts in enumerate(counts)
    ]
    audit = frame(
        spark,
        "run_id string, task string, catalog string, run_ts timestamp, rows_in int, rejects int",
        rows,
    )
    drift = detect_run_drift(audit, baseline_runs=2, page_runs=3)
    baselines = [None, 0.1, 0.1, 0.1, 19 / 140, 0.1, 0.13]
    assert_same_rows(
        drift.select("run_id", "baseline_rate", "reject_spike", "input_drop"),
        [(str(n), rate, n in (3, 5), n in (3, 6)) for n, rate in enumerate(baselines)],
    )
