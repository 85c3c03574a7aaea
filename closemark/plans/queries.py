"""Entry points that run the batch jobs against a data folder in a temporary deployment and return their output."""

from collections.abc import Iterable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closemark.layers import bronze, gold, silver, tables
from closemark.plans import bronze_job, bulk_job, silver_job
from closemark.plans.daily_job import compact_data_tables, run_daily
from closemark.plans.gold_job import run_gold
from closemark.plans.refresh_job import (
    Load,
    compute_load_impact,
    refresh_gold,
    refresh_silver,
)
from closemark.plans.rehearsal import Rehearsal, run_recovery_drill
from closemark.scratch import materialize, new_scratch_path
from closemark.session import run_in_parallel, create_local_df
from closemark.snapshot import open_snapshot
from closemark.sources.landing import write_files_to_folder
from closemark.sources.price_csv import read_window_files
from closemark.sources.tables import Compaction


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on top of the stored history and return its three audit rows."""
    deployment = Rehearsal(
        open_snapshot(spark, data_dir), tables.HISTORY_TABLES
    ).land_price_files()
    return run_daily(deployment, deployment.tickets, run_time=deployment.run_time)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a silver layer failure in the daily job, rerun the job and return the P&L table."""
    deployment = Rehearsal(
        open_snapshot(spark, data_dir), tables.HISTORY_TABLES
    ).land_price_files()
    run_recovery_drill(
        deployment, unreachable=[tables.SILVER_QUARANTINE, tables.SILVER_TRADES]
    )
    return deployment.read(tables.GOLD_PNL)


def first_run_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load on an empty deployment and return catalog metadata for its eight tables."""
    deployment = Rehearsal(open_snapshot(spark, data_dir)).land_price_files()
    run_daily(deployment, deployment.tickets, run_time=deployment.run_time)
    return deployment.inventory()


def price_files_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pending price files for inspection without loading them into bronze."""
    landing_dir = write_files_to_folder(
        open_snapshot(spark, data_dir).read("price_files"),
        new_scratch_path(spark, "landing"),
        "file_name",
    )
    return read_window_files(spark.read, landing_dir)


def bronze_prices_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending price files and return the full bronze price table."""
    deployment = Rehearsal(
        open_snapshot(spark, data_dir), [tables.BRONZE_PRICES]
    ).land_price_files()
    bars, _ = bronze_job.read_landed_prices(deployment)
    return bronze_job.load_prices(deployment, bars, deployment.run_time)


def bronze_trades_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending trade tickets and return the full bronze trade table."""
    deployment = Rehearsal(open_snapshot(spark, data_dir), [tables.BRONZE_TRADES])
    return bronze_job.load_trades(deployment, deployment.tickets, deployment.run_time)


def bronze_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze job and return its counts."""
    deployment = Rehearsal(
        open_snapshot(spark, data_dir), tables.BRONZE_TABLES
    ).land_price_files()
    counts = bronze_job.run_bronze(deployment, deployment.tickets, deployment.run_time)
    return _counts_to_df(spark, asdict(counts) | counts.metrics._asdict())


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the prices that are usable for marking trades."""
    deployment = Rehearsal(open_snapshot(spark, data_dir), [tables.BRONZE_PRICES])
    silver_job.publish_prices(deployment, deployment.run_time)
    return deployment.read(tables.SILVER_PRICES)


def silver_trades_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trade tickets that fail a data quality rule, with all their rejection reasons."""
    deployment = Rehearsal(open_snapshot(spark, data_dir))
    silver_job.publish_quarantine(
        deployment, deployment.snapshot.checked_trades, deployment.run_time
    )
    return deployment.read(tables.SILVER_QUARANTINE)


def silver_trades_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid version of each trade."""
    deployment = Rehearsal(open_snapshot(spark, data_dir))
    silver_job.publish_clean_trades(
        deployment, deployment.snapshot.checked_trades, deployment.run_time
    )
    return deployment.read(tables.SILVER_TRADES)


def silver_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and return its bronze-to-silver reconciliation counts."""
    deployment = Rehearsal(open_snapshot(spark, data_dir), tables.BRONZE_TABLES)
    return _counts_to_df(
        spark, asdict(silver_job.run_silver(deployment, deployment.run_time))
    )


def gold_trade_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each clean trade's P&L against the latest close on or before its date."""
    deployment = Rehearsal(open_snapshot(spark, data_dir))
    deployment.overwrite(
        tables.GOLD_PNL, deployment.snapshot.trade_pnl, deployment.run_time
    )
    return deployment.read(tables.GOLD_PNL)


def gold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish positions by book and symbol."""
    deployment = Rehearsal(open_snapshot(spark, data_dir))
    deployment.overwrite(
        tables.GOLD_POSITIONS, deployment.snapshot.positions, deployment.run_time
    )
    return deployment.read(tables.GOLD_POSITIONS)


def gold_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on newly written silver tables and return its reconciliation counts."""
    deployment = Rehearsal(open_snapshot(spark, data_dir), [tables.BRONZE_PRICES])
    run_in_parallel(
        spark,
        lambda: silver_job.publish_clean_trades(
            deployment, deployment.snapshot.checked_trades, deployment.run_time
        ),
        lambda: silver_job.publish_prices(deployment, deployment.run_time),
    )
    return _counts_to_df(spark, asdict(run_gold(deployment, deployment.run_time)))


def incremental_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, load the pending batches, revalidate only the affected trades and return the clean trades."""
    deployment = Rehearsal(open_snapshot(spark, data_dir), tables.BRONZE_TABLES)
    silver_job.rebuild_silver(deployment, deployment.run_time)
    refresh_silver(deployment, _load_pending_batches(deployment), deployment.run_time)
    return deployment.read(tables.SILVER_TRADES)


def incremental_pnl_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, load the pending batches, refresh gold incrementally and return the changed trades."""
    snapshot = open_snapshot(spark, data_dir)
    deployment = Rehearsal(snapshot, tables.BRONZE_TABLES)
    known_symbols = silver_job.publish_known_symbols(deployment, deployment.run_time)

    def write_gold_tables() -> None:
        clean_trades = materialize(
            silver.clean_trades(
                silver.validate_trades(snapshot.raw_trades, known_symbols)
            )
        )
        run_in_parallel(
            spark,
            lambda: deployment.overwrite(
                tables.GOLD_PNL,
                gold.trade_pnl(clean_trades, snapshot.usable_prices),
                deployment.run_time,
            ),
            lambda: deployment.overwrite(
                tables.GOLD_POSITIONS, gold.positions(clean_trades), deployment.run_time
            ),
        )

    _, load = run_in_parallel(
        spark, write_gold_tables, lambda: _load_pending_batches(deployment)
    )
    return refresh_gold(deployment, load, deployment.run_time)


def bulk_tree_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracted bulk download from its directory tree and return the stored bars."""
    deployment = Rehearsal(open_snapshot(spark, data_dir))
    bulk_dir = write_files_to_folder(
        deployment.snapshot.read("bulk_files"), f"{deployment.folder}/bulk", "file_path"
    )
    bulk_job.load_bulk_tree(deployment, bulk_dir, deployment.run_time)
    return deployment.read(bulk_job.BULK_PRICES).drop("_ingested_at")


def bulk_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed ZIP archives, quarantining corrupt ones, and return the stored bars."""
    deployment = Rehearsal(open_snapshot(spark, data_dir))
    archive_dir = write_files_to_folder(
        deployment.snapshot.read("bulk_archives"),
        f"{deployment.folder}/archives",
        "archive_name",
    )
    bulk_job.load_archives(deployment, archive_dir, deployment.run_time)
    return deployment.read(bulk_job.ARCHIVE_PRICES).drop("_ingested_at")


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven data tables as small files, compact them and report row and file counts before and after."""
    snapshot = open_snapshot(spark, data_dir)
    deployment = Rehearsal(snapshot)
    clean_trades = materialize(snapshot.clean_trades)
    table_data = {
        "market_prices_raw": (tables.BRONZE_PRICES, snapshot.raw_prices),
        "trades_raw": (tables.BRONZE_TRADES, snapshot.raw_trades),
        "silver_prices": (tables.SILVER_PRICES, snapshot.usable_prices),
        "silver_trades_quarantine": (tables.SILVER_QUARANTINE, snapshot.quarantine),
        "silver_trades_clean": (tables.SILVER_TRADES, clean_trades),
        "gold_trade_pnl": (
            tables.GOLD_PNL,
            gold.trade_pnl(clean_trades, snapshot.usable_prices),
        ),
        "gold_positions": (tables.GOLD_POSITIONS, gold.positions(clean_trades)),
    }
    run_in_parallel(
        spark,
        *(
            partial(deployment.store_scattered, spec, df)
            for spec, df in table_data.values()
        ),
    )
    compaction_stats = compact_data_tables(deployment)
    report = [
        {"table_name": name, **compaction_stats[spec]._asdict()}
        for name, (spec, _) in table_data.items()
    ]
    return create_local_df(
        spark, report, f"table_name string, {_bigint_schema(Compaction._fields)}"
    )


def _load_pending_batches(deployment: Rehearsal) -> Load:
    """Upsert the pending trade and price batches into bronze and compute their downstream impact."""
    snapshot = deployment.snapshot
    run_in_parallel(
        deployment.spark,
        lambda: deployment.table(tables.BRONZE_TRADES).upsert(
            snapshot.incoming_trades, bronze.TRADE_KEY
        ),
        lambda: deployment.table(tables.BRONZE_PRICES).upsert(
            snapshot.incoming_prices, bronze.PRICE_KEY
        ),
    )
    return compute_load_impact(
        deployment, snapshot.incoming_prices, snapshot.incoming_trades
    )


def _counts_to_df(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return create_local_df(spark, [counts], _bigint_schema(counts))


def _bigint_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} bigint" for name in column_names)
