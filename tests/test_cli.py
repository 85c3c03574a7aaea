"""End-to-end CLI tests for the daily workflow. The vendor is stubbed with synthetic files read via ``file:`` URLs."""

import re

import pytest

from closemark import cli
from closemark.quality.queries import load_pnl_impact
from tests.builders import make_bulk_csv, raw_trades, ticket, make_window_csv, zipped
from tests.helpers import assert_same_rows, run_reference_sql


def test_end_to_end_from_download_to_positions(spark, tmp_path, monkeypatch, capsys):
    def run_cli(command, *options):
        return cli.main(
            [command, str(tmp_path / "root"), *map(str, options), "--catalog", "desk"]
        )

    tickers_file = tmp_path / "tickers.csv"
    tickets_dir = tmp_path / "tickets"
    tickers_file.write_text("ticker\naaa.us\nbbb.us\n")
    (tmp_path / "AAA.US-20260309").write_text(make_window_csv({5: 100}))
    monkeypatch.setenv(
        cli.VENDOR_URL_ENV_VAR, tmp_path.as_uri() + "/{symbol}-{end_key}"
    )
    raw_trades(spark, [ticket(), ticket("T2", symbol="BBB.US")]).write.parquet(
        str(tickets_dir)
    )
    download_args = [
        "download",
        "--tickers",
        tickers_file,
        "--end",
        "2026-03-09",
        "--pause",
        0,
    ]

    assert run_cli("setup") == 0
    assert run_cli(*download_args, "--start", "2026-04-01") == 1
    with pytest.raises(ValueError, match="has 2 symbols"):
        run_cli(*download_args, "--max-symbols", 1)
    assert run_cli(*download_args) == 2
    assert re.search("symbol='BBB.US'.*cause='request_failed'", capsys.readouterr().out)
    assert run_cli("download-and-run", *download_args[1:]) == 2
    assert not spark.catalog.tableExists("desk_audit.run_audit")
    assert run_cli("daily", "--tickets", tickets_dir) == 0
    assert_same_rows(
        spark.sql("SELECT trade_id, pnl FROM desk_gold.daily_pnl"), [("T1", 10.0)]
    )

    (tmp_path / "BBB.US-20260309").write_text(make_window_csv({4: 90}))
    assert run_cli(*download_args) == run_cli("export", tmp_path / "preview") == 0
    assert_same_rows(
        load_pnl_impact(spark, str(tmp_path / "preview")), [("A", "added", 1, -90.0)]
    )
    assert run_cli("watch") == run_cli("compact") == 0
    assert_same_rows(
        spark.sql("SELECT trade_id, pnl FROM desk_gold.daily_pnl"),
        [("T1", 10.0), ("T2", -90.0)],
    )

    assert run_cli("daily", "--incremental") == 0
    assert spark.table("desk_audit.run_audit").count() == 6
    assert (
        run_cli("bronze")
        == run_cli("silver")
        == run_cli("gold")
        == run_cli("superseded")
        == 0
    )
    assert "/desk/gold/positions/" in capsys.readouterr().out
    assert spark.table("desk_gold.positions").count() == 2
    assert run_cli("stream", "validate", tickets_dir) == 0
    assert spark.table("desk_silver.tickets_valid").count() == 2


def test_bulk_command_loads_zip_archives(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "week.zip").write_bytes(
        zipped({"a.txt": make_bulk_csv("AAA.US", {5: 1, 6: 2})})
    )
    assert (
        cli.main(
            [
                "bulk",
                str(tmp_path),
                str(tmp_path / "drop"),
                "--zipped",
                "--catalog",
                "history",
            ]
        )
        == 0
    )
    assert spark.table("history_bronze.archive_prices_raw").count() == 2


def test_query_command_writes_parquet_output(spark, odd_dir, tmp_path):
    assert (
        cli.main(["query", "weekly_bars", odd_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_reference_sql(odd_dir, "weekly_bars"),
    )
