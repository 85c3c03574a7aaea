"""Run the download steps against a data folder, replaying its recorded vendor responses."""

from pyspark.sql import DataFrame, SparkSession

from closemark.download import arguments, job, screening
from closemark.download.vendors import create_replay_vendor
from closemark.layers import tables
from closemark.plans import download_job
from closemark.plans.rehearsal import Rehearsal
from closemark.scratch import materialize, new_scratch_path
from closemark.snapshot import Snapshot, open_snapshot


def ticker_list_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct uppercase symbols of each ticker list, numbered by first appearance."""
    return arguments.with_list_position(
        arguments.normalize_symbols(open_snapshot(spark, data_dir).read("ticker_lines"))
    )


def fetch_windows_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each download's date window, applying defaults and flagging invalid arguments."""
    return arguments.resolve_date_windows(
        open_snapshot(spark, data_dir).read("fetch_requests")
    )


def payload_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recorded response is a price file, and report the reason if it is not."""
    return screening.validate_recorded_responses(
        open_snapshot(spark, data_dir).read("fetch_responses")
    )


def fetch_and_land_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all downloads into a new landing folder and return the outcome for each requested symbol."""
    snapshot = open_snapshot(spark, data_dir)
    requests_df = arguments.plan_requests(*_load_symbols_and_windows(snapshot))
    vendor = create_replay_vendor(snapshot.read("fetch_responses"))
    outcomes_df = job.fetch_and_land(
        requests_df, vendor, new_scratch_path(spark, "landing")
    )
    return outcomes_df.select(
        "fetch_id", "symbol", "outcome", "file_name", "file_bytes"
    )


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download succeeded, was incomplete or failed to start, and which symbols to retry."""
    snapshot = open_snapshot(spark, data_dir)
    symbols_df, windows_df = _load_symbols_and_windows(snapshot)
    vendor = create_replay_vendor(snapshot.read("fetch_responses"))
    return job.summarize(
        windows_df,
        symbols_df,
        job.fetch(arguments.plan_requests(symbols_df, windows_df), vendor),
    )


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fetch outcomes and return the failure cause for each skipped symbol."""
    deployment = Rehearsal(open_snapshot(spark, data_dir))
    requests_df = arguments.plan_requests(
        *_load_symbols_and_windows(deployment.snapshot)
    )
    vendor = create_replay_vendor(deployment.snapshot.read("fetch_responses"))
    deployment.table(download_job.FETCH_OUTCOMES).replace(
        job.fetch(requests_df, vendor)
    )
    return download_job.read_fetch_failures(deployment).drop("error")


def fetch_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch prices, run the daily pipeline excluding incomplete downloads, and return the P&L table."""
    deployment = Rehearsal(open_snapshot(spark, data_dir), tables.HISTORY_TABLES)
    symbols_df, windows_df = _load_symbols_and_windows(deployment.snapshot)
    vendor = create_replay_vendor(deployment.snapshot.read("fetch_responses"))
    download_job.run_from_vendor(
        deployment,
        symbols_df,
        windows_df,
        vendor,
        deployment.tickets,
        run_time=deployment.run_time,
    )
    return (
        deployment.table(tables.GOLD_PNL)
        .read()
        .drop(*tables.PROCESSING_TIMESTAMP_COLUMNS)
    )


def _load_symbols_and_windows(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    symbols_df = materialize(arguments.normalize_symbols(snapshot.read("ticker_lines")))
    return symbols_df, arguments.resolve_date_windows(snapshot.read("fetch_requests"))
