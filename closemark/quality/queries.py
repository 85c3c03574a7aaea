"""Entry points for running data quality reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from closemark.layers import silver
from closemark.plans.rehearsal import Rehearsal
from closemark.quality import (
    bookings,
    completeness,
    faults,
    flow,
    load_preview,
    prices,
    quarantine,
)
from closemark.scratch import materialize
from closemark.snapshot import open_snapshot
from closemark.sources.price_csv import parse_bulk_files


def complete_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trades with a quantity, timestamp and finite price, and write the rest to a separate table."""
    sandbox = Rehearsal(open_snapshot(spark, data_dir))
    clean_trades = materialize(sandbox.snapshot.clean_trades)
    sandbox.table(completeness.INCOMPLETE_TRADES).replace(
        completeness.find_incomplete_trades(clean_trades)
    )
    return completeness.complete_trades(clean_trades)


def rule_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trade rule's failure rate per load date, and how many rows fail only that rule."""
    return quarantine.compute_rule_failure_rates(
        open_snapshot(spark, data_dir).checked_trades
    )


def unknown_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traded symbols that have no prices, with row and trade counts and a suggested ticker."""
    snapshot = open_snapshot(spark, data_dir)
    return quarantine.find_unknown_symbols(snapshot.raw_trades, snapshot.known_symbols)


def rejected_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose P&L uses an outdated version because their correction is quarantined."""
    snapshot = open_snapshot(spark, data_dir)
    return quarantine.find_rejected_corrections(
        snapshot.clean_trades, snapshot.quarantine
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 quarantined rows per combination of reasons for analyst review."""
    return quarantine.review_sample(open_snapshot(spark, data_dir).quarantine)


def quarantine_repair_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose formatting fixes for quarantined tickets that would become the current version if resubmitted."""
    snapshot = open_snapshot(spark, data_dir)
    return quarantine.propose_repairs(
        snapshot.quarantine, snapshot.clean_trades, snapshot.known_symbols
    )


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid trade version, including when it arrived, when it was superseded and what it changed."""
    return bookings.build_version_history(open_snapshot(spark, data_dir).checked_trades)


def correction_pnl_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and direction of the P&L changes caused by corrections, per book."""
    snapshot = open_snapshot(spark, data_dir)
    return bookings.compute_correction_impact(
        snapshot.checked_trades, snapshot.usable_prices
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between trade execution and ingestion, per book."""
    snapshot = open_snapshot(spark, data_dir)
    return bookings.summarize_late_arrivals(
        snapshot.complete_trades, snapshot.raw_trades
    )


def suspected_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that match another's terms within five seconds and may be one execution under two IDs."""
    return bookings.find_double_bookings(open_snapshot(spark, data_dir).complete_trades)


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced outside the day's low-high range."""
    snapshot = open_snapshot(spark, data_dir)
    return bookings.find_off_market_trades(snapshot.complete_trades, snapshot.bars)


def price_bar_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored price rows that are incomplete, implausible or in conflict with another row."""
    return prices.find_invalid_bars(open_snapshot(spark, data_dir).raw_prices)


def stale_mark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the closes used to mark each symbol's trades."""
    return prices.summarize_mark_staleness(open_snapshot(spark, data_dir).trade_pnl)


def mark_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trades and P&L that depend on each loaded price file."""
    snapshot = open_snapshot(spark, data_dir)
    return prices.summarize_mark_lineage(snapshot.trade_pnl, snapshot.raw_prices)


def bulk_price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bulk download against stored prices, counting matching, mismatched and missing days."""
    snapshot = open_snapshot(spark, data_dir)
    return prices.reconcile_bulk(
        parse_bulk_files(snapshot.read("bulk_files")), snapshot.closes
    )


def price_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pending price file and count its suspect rows and the rows the load would store."""
    snapshot = open_snapshot(spark, data_dir)
    return load_preview.build_price_file_report(
        snapshot.read("price_files"), snapshot.delivered_prices
    )


def merge_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge keys for which loading the pending batch would silently drop a conflicting ticket."""
    snapshot = open_snapshot(spark, data_dir)
    return load_preview.find_key_collisions(
        snapshot.raw_trades, snapshot.read("trade_batch")
    )


def quarantine_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trades that the pending load would release from quarantine or remove from the clean table."""
    snapshot = open_snapshot(spark, data_dir)
    return load_preview.preview_quarantine_changes(
        snapshot.raw_trades,
        snapshot.raw_prices,
        snapshot.incoming_trades,
        snapshot.incoming_prices,
    )


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored closes that the pending price files would change, with the number of trades marked at each."""
    snapshot = open_snapshot(spark, data_dir)
    return load_preview.preview_price_restatements(
        snapshot.closes, snapshot.incoming_prices, snapshot.trade_pnl
    )


def load_pnl_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loading the pending trades and prices would change each book's P&L."""
    snapshot = open_snapshot(spark, data_dir)
    stored = load_preview.BronzeRows(snapshot.raw_trades, snapshot.raw_prices)
    incoming = load_preview.BronzeRows(
        snapshot.incoming_trades, snapshot.incoming_prices
    )
    return load_preview.preview_pnl_impact(
        materialize(snapshot.trade_pnl), stored, incoming
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sketches per load date, and estimate distinct trades and symbols per day, per month and overall."""
    sandbox = Rehearsal(open_snapshot(spark, data_dir))
    sketch_table = sandbox.table(flow.DAILY_SKETCHES)
    sketch_table.upsert(
        flow.build_daily_sketches(sandbox.snapshot.raw_trades), ["load_date"]
    )
    return flow.estimate_distinct_counts(sketch_table.read())


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 0.5% of the raw tickets with a non-null symbol."""
    return flow.find_frequent_symbols(open_snapshot(spark, data_dir).raw_trades)


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid ticket of each trade, with fields corrupted at fixed rates."""
    return faults.inject_faults(
        silver.get_latest_valid_versions(open_snapshot(spark, data_dir).checked_trades)
    )


def inject_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tickets plus synthetic second and third versions of a random sample."""
    return faults.inject_corrections(open_snapshot(spark, data_dir).raw_trades)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tickets plus exact duplicates of a random sample."""
    return faults.inject_duplicates(open_snapshot(spark, data_dir).raw_trades)
