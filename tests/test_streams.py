"""Streaming results must match the batch results regardless of arrival order or failure point."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from closemark.layers import silver, tables
from closemark.plans.bulk_job import UNREADABLE_ARCHIVES
from closemark.plans.rehearsal import Rehearsal
from closemark.snapshot import Snapshot
from closemark.streaming import arrivals, marks, positions, queries, tickets
from closemark.streaming.batches import Pace
from closemark.streaming.replay import create_file_feed, create_parquet_feed
from tests.builders import (
    INF,
    make_bar,
    make_bulk_csv,
    day,
    load_time,
    raw_prices,
    raw_trades,
    ticket,
    make_window_csv,
    zipped,
)
from tests.helpers import (
    assert_layers_match_sql,
    assert_same_rows,
    extract_archive_bars,
    paths_read,
    run_sql,
    run_reference_sql,
    stop_after_publishing,
    stop_before_publishing,
)

MERGED_ARCHIVES_SQL = """
WITH winners AS (
    SELECT DISTINCT ON (ticker, date)
        ticker, date, open, high, low, close, volume, archive_name || '/' || member_path, landed_at
    FROM bars JOIN bulk_archives USING (archive_name)
    ORDER BY landed_at DESC, archive_name DESC, member_path DESC,
        close DESC, volume DESC, open DESC, high DESC, low DESC
)
SELECT s.* FROM market_prices_raw s
ANTI JOIN winners w ON s.ticker IS NOT DISTINCT FROM w.ticker AND s.date IS NOT DISTINCT FROM w.date
UNION ALL SELECT * FROM winners
"""


@pytest.fixture
def site(spark, odd_dir):
    return Rehearsal(Snapshot(spark, odd_dir))


@pytest.fixture
def feed(site):
    return create_parquet_feed(site.snapshot.raw_trades, f"{site.folder}/tickets")


def split_in_half(df):
    """Split a DataFrame in two by row hash, independently of arrival order."""
    is_even = F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0
    return df.filter(is_even), df.filter(~is_even)


def replay_with_failures(source_feed, start_query, output_specs):
    """Replay a feed in two micro-batches, injecting failures into the second.

    The query fails before publishing each output table in turn and after publishing the last, then runs to completion.
    """
    first_df, second_df = split_in_half(source_feed.rows)
    source_feed.deliver(first_df)
    start_query().awaitTermination()
    source_feed.deliver(second_df)
    for spec in output_specs:
        with stop_before_publishing(spec):
            start_query().awaitTermination()
    with stop_after_publishing(output_specs[-1]):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_trade_upsert_matches_batch_after_failures(site, feed, odd_dir):
    feed.deliver(split_in_half(feed.rows)[0])
    trigger = Pace(max_batch_bytes=1, batches_per_compaction=2)
    replay_with_failures(
        feed,
        lambda: tickets.store_tickets(site, feed.folder, trigger),
        [tables.BRONZE_TRADES],
    )
    assert_same_rows(
        site.read(tables.BRONZE_TRADES),
        run_reference_sql(odd_dir, "stream_trades_upsert"),
    )


def test_trade_upsert_matches_keys_across_partitions_and_writers(spark, deployment):
    trades_dir = f"{deployment.folder}/tickets"
    table = deployment.table(tables.BRONZE_TRADES)

    def ingest_batch(*batch):
        raw_trades(spark, batch).write.mode("append").parquet(trades_dir)
        tickets.store_tickets(deployment, trades_dir).awaitTermination()

    ingest_batch(ticket(loaded=5))
    ingest_batch(ticket(loaded=40), ticket(loaded=70), ticket(loaded=100))
    table.append(
        raw_trades(spark, [ticket("older", loaded=5), ticket("newer", loaded=70)])
    )
    ingest_batch(ticket("older", loaded=40), ticket("newer", loaded=40))
    expected = [
        ("T1", load_time(100)),
        ("older", load_time(40)),
        ("newer", load_time(70)),
    ]
    assert_same_rows(table.read().select("trade_id", "_ingested_at"), expected)


@pytest.mark.parametrize("kind", ["store", "positions", "marks"])
def test_trade_micro_batch_reads_only_latest_partitions_for_its_keys(
    spark, deployment, kind
):
    trades_dir = f"{deployment.folder}/tickets"
    prices_dir = f"{deployment.folder}/prices"
    known_symbols = silver.known_symbols(raw_prices(spark, [make_bar()]))
    start_query = {
        "store": lambda: tickets.store_tickets(deployment, trades_dir),
        "positions": lambda: positions.keep_positions(
            deployment, trades_dir, known_symbols
        ),
        "marks": lambda: marks.start_trade_marks_stream(
            deployment, trades_dir, prices_dir
        ),
    }[kind]
    for days in ((5, 70, 100), (101,)):
        batch = [
            ticket(trade_id, loaded=d, trade_ts=str(day(d)))
            for d in days
            for trade_id in (None, f"T{d // 100}")
        ]
        raw_trades(spark, batch).write.mode("append").parquet(trades_dir)
        raw_prices(spark, [make_bar(on=d) for d in days]).write.mode("append").parquet(
            prices_dir
        )
        with paths_read() as paths:
            start_query().awaitTermination()
    assert any("month=202606" in path for path in paths) and not any(
        "month=202603" in path for path in paths
    )


def test_new_price_file_does_not_scan_older_partitions_or_trades(spark, deployment):
    deployment.table(tables.BRONZE_TRADES).append(
        raw_trades(spark, [ticket(), ticket("T2", trade_ts=str(day(101)))])
    )
    for end, closes in (("0608", {5: 1, 100: 2}), ("0609", {101: 3})):
        Path(deployment.landing_folder, f"AAA.US_20260301_2026{end}.csv").write_text(
            make_window_csv(closes)
        )
        with paths_read() as paths:
            arrivals.watch_price_files(deployment).awaitTermination()
    assert not any("month=202603" in path or "/trades_" in path for path in paths)
    assert_same_rows(
        deployment.read(tables.GOLD_PNL).select("trade_id", "close_price"),
        [("T1", 1.0), ("T2", 3.0)],
    )


def test_trade_validation_matches_batch_after_failures(site, feed, odd_dir):
    outputs = [tickets.REJECTED_TICKETS]
    replay_with_failures(
        feed,
        lambda: tickets.validate_tickets(
            site, feed.folder, site.snapshot.known_symbols
        ),
        outputs,
    )
    assert_same_rows(
        tickets.count_validation_results(site),
        run_reference_sql(odd_dir, "stream_trade_validation"),
    )
    assert_same_rows(
        site.read(tickets.REJECTED_TICKETS),
        run_reference_sql(odd_dir, "silver_trades_quarantine"),
    )


def test_hourly_flow_matches_batch_after_failures(site, feed, odd_dir):
    outputs = [tickets.HOURLY_FLOW]
    replay_with_failures(
        feed,
        lambda: tickets.count_hourly_flow(
            site, feed.folder, site.snapshot.known_symbols
        ),
        outputs,
    )
    assert_same_rows(
        site.read(tickets.HOURLY_FLOW),
        run_reference_sql(odd_dir, "stream_hourly_trade_flow"),
    )


def test_hourly_flow_salts_every_shuffle_on_symbol(
    site, feed, odd_dir, as_if_huge, capsys
):
    feed.deliver(feed.rows)
    query = tickets.count_hourly_flow(site, feed.folder, site.snapshot.known_symbols)
    query.awaitTermination()
    query.explain()
    symbol_shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange" in line and "symbol" in line
    ]
    assert symbol_shuffles and all("_salt" in line for line in symbol_shuffles)
    assert_same_rows(
        site.read(tickets.HOURLY_FLOW),
        run_reference_sql(odd_dir, "stream_hourly_trade_flow"),
    )


def test_hourly_flow_deduplicates_trades_redelivered_after_restart(site, feed, odd_dir):
    for _ in range(2):
        feed.deliver(feed.rows)
        tickets.count_hourly_flow(
            site, feed.folder, site.snapshot.known_symbols
        ).awaitTermination()
    assert_same_rows(
        site.read(tickets.HOURLY_FLOW),
        run_reference_sql(odd_dir, "stream_hourly_trade_flow"),
    )


def test_live_positions_match_batch_after_failures(site, feed, odd_dir):
    outputs = [
        positions.POSITION_LEDGER,
        tables.GOLD_POSITIONS,
        positions.LIVE_VERSIONS,
    ]
    replay_with_failures(
        feed,
        lambda: positions.keep_positions(
            site, feed.folder, site.snapshot.known_symbols
        ),
        outputs,
    )
    assert_same_rows(
        site.read(tables.GOLD_POSITIONS), run_reference_sql(odd_dir, "gold_positions")
    )


def test_corrections_fully_retract_extreme_prices_from_live_positions(
    spark, deployment
):
    known_symbols = silver.known_symbols(raw_prices(spark, [make_bar()]))
    trades_dir = f"{deployment.folder}/tickets"
    initial_trades = [
        ticket("plain", price="10.01"),
        ticket("huge", price="1e18"),
        ticket("nan", price="NaN"),
        ticket("moved", book="LEFT"),
        ticket("sized", book="B"),
        ticket("inf", price="inf", book="C"),
        ticket("inf too", price="inf", book="C"),
    ]
    corrections = [
        ticket(trade_id, 2, price="10.01")
        for trade_id in ("huge", "nan", "moved", "inf")
    ]
    for batch in (
        initial_trades,
        [*corrections, ticket("sized", 2, qty=None, book="B")],
    ):
        raw_trades(spark, batch).write.mode("append").parquet(trades_dir)
        positions.keep_positions(
            deployment, trades_dir, known_symbols
        ).awaitTermination()
    assert_same_rows(
        deployment.read(tables.GOLD_POSITIONS).drop("symbol"),
        [("A", 50, 50, 10.01, 5), ("B", None, None, None, 1), ("C", 10, 10, INF, 1)],
    )


def test_trades_are_marked_when_prices_arrive_late(site, feed, odd_dir):
    price_feed = create_parquet_feed(site.snapshot.raw_prices, f"{site.folder}/prices")
    Path(price_feed.folder).mkdir()
    feed.deliver(feed.rows)
    marks.start_trade_marks_stream(
        site, feed.folder, price_feed.folder
    ).awaitTermination()
    assert site.read(tables.GOLD_PNL).isEmpty()

    outputs = [tables.BRONZE_PRICES, tables.GOLD_PNL]
    replay_with_failures(
        price_feed,
        lambda: marks.start_trade_marks_stream(site, feed.folder, price_feed.folder),
        outputs,
    )
    assert_same_rows(
        site.read(tables.GOLD_PNL), run_reference_sql(odd_dir, "gold_trade_pnl")
    )


def test_out_of_order_price_files_match_batch(spark, odd_dir):
    site = Rehearsal(Snapshot(spark, odd_dir), tables.BRONZE_TABLES)
    price_feed = create_file_feed(
        site.snapshot.read("price_files"), site.landing_folder, "file_name"
    )
    is_late = F.col("file_name").rlike("^NEW|20251231")
    price_feed.deliver(price_feed.rows.filter(~is_late))
    arrivals.watch_price_files(site, site.clock).awaitTermination()
    price_feed.deliver(price_feed.rows.filter(is_late))
    for spec in (tables.SILVER_QUARANTINE, arrivals.LATEST_WINDOW_BARS):
        with stop_before_publishing(spec):
            arrivals.watch_price_files(site, site.clock).awaitTermination()
    arrivals.watch_price_files(site, site.clock).awaitTermination()
    assert_layers_match_sql(
        site,
        odd_dir,
        market_prices_raw=run_reference_sql(odd_dir, "bronze_prices_load"),
    )


def test_out_of_order_archives_match_batch(spark, odd_dir):
    site = Rehearsal(Snapshot(spark, odd_dir), tables.BRONZE_TABLES)
    archive_feed = create_file_feed(
        site.snapshot.read("bulk_archives"), f"{site.folder}/archives", "archive_name"
    )
    replay_with_failures(
        archive_feed,
        lambda: arrivals.watch_archives(site, archive_feed.folder, archive_feed.rows),
        [tables.SILVER_PRICES],
    )
    merged_prices = run_sql(
        odd_dir, MERGED_ARCHIVES_SQL, bars=extract_archive_bars(odd_dir)
    )
    assert_layers_match_sql(site, odd_dir, market_prices_raw=merged_prices)
    assert_same_rows(
        site.read(UNREADABLE_ARCHIVES).select("archive_name"), [("cut.zip",)]
    )


def test_archive_stream_matches_batch_on_sample_data(spark, data_dir):
    merged_prices = run_sql(
        data_dir, MERGED_ARCHIVES_SQL, bars=extract_archive_bars(data_dir)
    )
    expected = run_reference_sql(
        data_dir, "silver_prices", market_prices_raw=merged_prices
    )
    assert_same_rows(queries.stream_archive_arrivals(spark, data_dir), expected)


def test_archive_arrival_time_falls_back_to_mtime_without_delivery_log(
    deployment, tmp_path
):
    archives_dir = tmp_path / "archives"
    archives_dir.mkdir()
    for name, close, arrival_day in [("_retry.zip", 1, 60), (".late.zip", 2, 10)]:
        (archives_dir / name).write_bytes(
            zipped({"s.txt": make_bulk_csv("S", {5: close, arrival_day: close})})
        )
        os.utime(archives_dir / name, (0, load_time(arrival_day).timestamp()))
        arrivals.watch_archives(deployment, str(archives_dir)).awaitTermination()
    assert_same_rows(
        deployment.read(tables.SILVER_PRICES).select("close", "_bronze_ingested_at"),
        [(1.0, load_time(60)), (1.0, load_time(60)), (2.0, load_time(10))],
    )


def test_first_file_without_ticker_does_not_block_later_files(deployment):
    for name in ("misnamed.csv.gz", "AAA.US_20260301_20260309.csv"):
        Path(deployment.landing_folder, name).write_text(make_window_csv({5: 1}))
        arrivals.watch_price_files(deployment).awaitTermination()
    assert_same_rows(
        deployment.read(tables.SILVER_PRICES).select("symbol"), [("",), ("AAA.US",)]
    )


def test_many_small_files_do_not_launch_one_task_per_file(spark, deployment):
    num_files = 10 * spark.sparkContext.defaultParallelism + 40
    for i in range(num_files):
        Path(deployment.landing_folder, f"S{i}.US_20260301_20260309.csv").write_text(
            make_window_csv({5: 1})
        )
    query = arrivals.watch_price_files(deployment)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_files / 2
    assert deployment.read(tables.SILVER_PRICES).count() == num_files
