"""Tests that reports and dry runs read a deployment in place without modifying it."""

from pathlib import Path

from closemark.audit.queries import recent_runs
from closemark.layers import tables
from closemark.plans.daily_job import run_daily
from closemark.plans.queries import bronze_prices_load
from closemark.portfolio.queries import book_daily_pnl
from closemark.quality.queries import load_pnl_impact, price_file_report
from closemark.snapshot import open_snapshot
from tests.builders import (
    make_bar,
    day,
    load_time,
    raw_prices,
    raw_trades,
    ticket,
    make_window_csv,
)
from tests.helpers import assert_same_rows


def test_reports_and_previews_do_not_modify_deployment(spark, deployment):
    folder = deployment.folder
    landing_folder = Path(deployment.landing_folder)
    (landing_folder / "AAA.US_20260301_20260409.csv").write_text(
        make_window_csv({4: 100, 40: 90})
    )
    run_daily(deployment, raw_trades(spark, [ticket()]), run_time=load_time(41))
    (landing_folder / "AAA.US_20260301_20260410.csv").write_text(
        make_window_csv({5: 103})
    )
    (landing_folder / "X:^B +.US_20260301_20260410.csv").write_text(
        make_window_csv({5: 98})
    )
    raw_trades(spark, [ticket("T2", symbol="X:^B +.US")]).write.parquet(
        f"{folder}/trade_batch.parquet"
    )
    mtimes_before = {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}

    report = book_daily_pnl(spark, folder)
    assert_same_rows(report.select("book", "trade_date", "pnl"), [("A", day(5), 10.0)])
    assert report.inputFiles() == deployment.table(tables.GOLD_PNL).read().inputFiles()
    assert recent_runs(spark, folder).count() == 3
    assert_same_rows(price_file_report(spark, folder).select("verdict"), [("ok",)] * 3)
    assert_same_rows(
        load_pnl_impact(spark, folder),
        [("A", "marked_again", 1, 30.0), ("A", "added", 1, -10.0)],
    )
    assert_same_rows(
        bronze_prices_load(spark, f"{folder}/").select("close"),
        [(100.0,), (90.0,), (103.0,), (98.0,)],
    )
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")
    }


def test_unpublished_layers_are_derived_from_bronze(spark, deployment):
    deployment.table(tables.BRONZE_TRADES).append(raw_trades(spark, [ticket()]))
    deployment.table(tables.BRONZE_PRICES).append(raw_prices(spark, [make_bar()]))
    snapshot = open_snapshot(spark, deployment.folder)
    assert_same_rows(snapshot.trade_pnl.select("trade_id", "pnl"), [("T1", 10.0)])
    assert all(
        snapshot.read(name).isEmpty()
        for name in ("trade_batch", "price_files", "run_audit")
    )
