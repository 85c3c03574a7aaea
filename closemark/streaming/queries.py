"""Queries that replay a data directory's history through a stream in several batches and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from closemark.layers import tables
from closemark.plans.refresh_job import build_if_absent
from closemark.plans.rehearsal import Rehearsal
from closemark.snapshot import open_snapshot
from closemark.sources.tables import TableSpec
from closemark.streaming import arrivals, marks, positions, tickets
from closemark.streaming.replay import (
    ReplaySource,
    create_file_feed,
    create_parquet_feed,
    replay,
)


def stream_price_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price files as they land, refresh the downstream layers, and return the P&L table."""
    deployment = Rehearsal(open_snapshot(spark, data_dir), tables.BRONZE_TABLES)
    price_feed = create_file_feed(
        deployment.snapshot.read("price_files"), deployment.landing_folder, "file_name"
    )
    replay(
        [price_feed], lambda: arrivals.watch_price_files(deployment, deployment.clock)
    )
    return _read_refreshed_table(deployment, tables.GOLD_PNL)


def stream_archive_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bulk archives as they land, refresh the downstream layers, and return the silver prices."""
    deployment = Rehearsal(open_snapshot(spark, data_dir), tables.BRONZE_TABLES)
    archive_feed = create_file_feed(
        deployment.snapshot.read("bulk_archives"),
        f"{deployment.folder}/archives",
        "archive_name",
    )
    replay(
        [archive_feed],
        lambda: arrivals.watch_archives(
            deployment, archive_feed.folder, archive_feed.rows, deployment.clock
        ),
    )
    return _read_refreshed_table(deployment, tables.SILVER_PRICES)


def stream_trades_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bronze trade table with one row per ID and version from the ticket feed."""
    deployment, feed = _setup_ticket_feed(spark, data_dir)
    replay([feed], lambda: tickets.store_tickets(deployment, feed.folder))
    return deployment.read(tables.BRONZE_TRADES)


def stream_trade_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming tickets to the valid or quarantine table, and count both by load day and reason."""
    deployment, feed = _setup_ticket_feed(spark, data_dir)
    replay(
        [feed],
        lambda: tickets.validate_tickets(
            deployment, feed.folder, deployment.snapshot.known_symbols
        ),
    )
    return tickets.count_validation_results(deployment)


def stream_hourly_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated incoming tickets by book and execution hour."""
    deployment, feed = _setup_ticket_feed(spark, data_dir)
    replay(
        [feed],
        lambda: tickets.count_hourly_flow(
            deployment, feed.folder, deployment.snapshot.known_symbols
        ),
    )
    return deployment.read(tickets.HOURLY_FLOW)


def stream_live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update positions from the ticket feed, retracting superseded versions."""
    deployment, feed = _setup_ticket_feed(spark, data_dir)
    replay(
        [feed],
        lambda: positions.keep_positions(
            deployment, feed.folder, deployment.snapshot.known_symbols, deployment.clock
        ),
    )
    return deployment.read(tables.GOLD_POSITIONS)


def stream_trade_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update trade P&L from a ticket feed and a price feed."""
    deployment, ticket_feed = _setup_ticket_feed(spark, data_dir)
    price_feed = create_parquet_feed(
        deployment.snapshot.raw_prices, f"{deployment.folder}/feeds/prices"
    )
    replay(
        [ticket_feed, price_feed],
        lambda: marks.start_trade_marks_stream(
            deployment, ticket_feed.folder, price_feed.folder, deployment.clock
        ),
    )
    return deployment.read(tables.GOLD_PNL)


def _read_refreshed_table(deployment: Rehearsal, spec: TableSpec) -> DataFrame:
    """Read a table, first building the downstream layers if no file arrived to trigger a micro-batch."""
    build_if_absent(deployment, deployment.run_time)
    return deployment.read(spec)


def _setup_ticket_feed(
    spark: SparkSession, data_dir: str
) -> tuple[Rehearsal, ReplaySource]:
    deployment = Rehearsal(open_snapshot(spark, data_dir))
    return deployment, create_parquet_feed(
        deployment.snapshot.raw_trades, f"{deployment.folder}/feeds/tickets"
    )
