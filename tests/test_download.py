"""Tests for the download job using stub vendors. No network access is required."""

import time

import pytest

from closemark.download import arguments, job, queries
from closemark.download.vendors import Vendor
from closemark.sources.price_csv import read_window_files
from tests.builders import WINDOW_HEADER, frame, make_window_csv
from tests.helpers import assert_same_rows, collect_rows, run_sql, run_reference_sql


@pytest.fixture
def requests_for(spark):
    schema = "fetch_id bigint, symbol string, start_key string, end_key string"
    return lambda symbols: frame(
        spark,
        schema,
        [(*request, "20260301", "20260309") for request in enumerate(symbols)],
    )


def test_records_failures_and_saves_valid_responses_unchanged(requests_for, tmp_path):
    body = f"\r\n{WINDOW_HEADER}\r\nö"
    responses = {
        "BUSY": (429, body),
        "BLANK": (200, " \n"),
        "PAGE": (200, "<html>\ndate"),
    }

    def fake_fetch(request):
        if request["symbol"] == "DOWN":
            raise TimeoutError
        return responses.get(request["symbol"], (200, body))

    requests_df = requests_for(["^A+", "^A+", "BUSY", "BLANK", "PAGE", "DOWN"])
    success_row = ("^A+", "ok", "^A+_20260301_20260309.csv", len(body.encode()))
    failures = {
        "BUSY": "http_error",
        "BLANK": "empty_body",
        "PAGE": "not_csv",
        "DOWN": "request_failed",
    }
    failure_rows = [
        (symbol, outcome, None, None) for symbol, outcome in failures.items()
    ]
    for _ in range(2):
        outcomes_df = job.fetch_and_land(
            requests_df, Vendor(fake_fetch, pause_seconds=0), str(tmp_path / "landing")
        )
        assert_same_rows(
            outcomes_df.select("symbol", "outcome", "file_name", "file_bytes"),
            [success_row, success_row, *failure_rows],
        )
        files = {
            path.name: path.read_bytes()
            for path in tmp_path.rglob("*")
            if path.is_file()
        }
        assert files == {success_row[2]: body.encode()}
    assert_same_rows(
        outcomes_df.filter("cause IS NOT NULL").select(
            "symbol", "cause", "error", "body_preview"
        ),
        [
            ("BUSY", "rate_limited", None, body.replace("\n", " ")),
            ("BLANK", "empty_body", None, None),
            ("PAGE", "not_csv", None, "<html>\ndate"),
            ("DOWN", "request_failed", "TimeoutError", None),
        ],
    )


def test_unsafe_file_names_round_trip_within_landing_folder(
    spark, requests_for, tmp_path
):
    symbols = ["BRK/B", "A/../../UP", "L" * 300]
    body = make_window_csv({5: 1})
    folder = str(tmp_path / "landing")
    outcomes_df = job.fetch_and_land(
        requests_for(symbols), Vendor(lambda _: (200, body), pause_seconds=0), folder
    )
    expected = [(symbol, f"{symbol}_20260301_20260309.csv") for symbol in symbols]
    assert_same_rows(
        outcomes_df.filter(f"outcome = 'ok' AND file_bytes = {len(body)}")[
            "symbol", "file_name"
        ],
        expected,
    )
    assert_same_rows(
        read_window_files(spark.read, folder).select("ticker", "_source_file"), expected
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["landing"]


def test_requests_are_deduplicated_and_throttled(requests_for, tmp_path):
    def fake_fetch(request):
        (tmp_path / str(time.time())).write_text(request["symbol"])
        return 200, WINDOW_HEADER

    outcomes_df = job.fetch(
        requests_for(["A", "B", "C", "A"]),
        Vendor(fake_fetch, pause_seconds=0.3),
        connections=1,
    )
    assert len(collect_rows(outcomes_df)) == outcomes_df.count() == 4
    first, second, third = sorted(float(path.name) for path in tmp_path.iterdir())
    assert min(second - first, third - second) >= 0.3


def test_ticker_list_is_normalized_preserving_order(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(
        'Ticker\r\nstraße\r\n\r\n "b.us" ,x\r\nticker\r\nB.US'.encode("utf-8-sig")
    )
    symbols_df = arguments.normalize_symbols(
        arguments.read_ticker_list(spark, str(tmp_path / "list.csv"), 7)
    )
    assert_same_rows(
        arguments.with_list_position(symbols_df),
        [(7, "STRASSE", 2, 1, 1), (7, "B.US", 4, 2, 2), (7, "TICKER", 5, 1, 3)],
    )


def test_only_successful_downloads_reach_gold(spark, data_dir):
    released_files = run_sql(
        data_dir,
        """
        SELECT DISTINCT ON (file_name) file_name, body AS content, received_at AS landed_at
        FROM landed JOIN summary USING (fetch_id)
        JOIN fetch_responses ON file_name = concat(ticker, '_', start_key, '_', end_key, '.csv')
        WHERE exit_code = 0 ORDER BY received_at DESC, response_id DESC
        """,
        landed=run_reference_sql(data_dir, "fetch_and_land_prices"),
        summary=run_reference_sql(data_dir, "fetch_summary"),
    )
    expected = run_reference_sql(
        data_dir, "gold_trade_pnl_after_load", price_files=released_files
    )
    assert released_files.num_rows
    assert_same_rows(queries.fetch_to_gold_run(spark, data_dir), expected)
