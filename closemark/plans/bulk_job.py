"""Load a bulk price download, extracted or zipped, into dedicated bronze tables."""

from datetime import datetime

from pyspark.sql import functions as F

from closemark.layers.tables import BAR_FIELDS, INGESTED_AT
from closemark.plans.deployment import Deployment
from closemark.session import run_in_parallel
from closemark.sources.archives import extract_archives, list_archives
from closemark.sources.price_csv import read_bulk_tree
from closemark.sources.tables import Field, TableSpec

_TICKER = Field("ticker", "string", "Ticker as written on the line.")
_ARCHIVE_NAME = Field("archive_name", "string", "File name of the ZIP archive.")

BULK_PRICES = TableSpec(
    "bronze",
    "bulk_prices_raw",
    "Every data line of the latest extracted bulk download, typed but not validated.",
    (
        _TICKER,
        *BAR_FIELDS,
        Field("_source_file", "string", "Path within the download."),
        INGESTED_AT,
    ),
)
ARCHIVE_PRICES = TableSpec(
    "bronze",
    "archive_prices_raw",
    "Every data line of the readable bulk archives, typed but not validated.",
    (
        _TICKER,
        *BAR_FIELDS,
        _ARCHIVE_NAME,
        Field("member_path", "string", "Path within the archive."),
        INGESTED_AT,
    ),
)
UNREADABLE_ARCHIVES = TableSpec(
    "bronze",
    "unreadable_archives",
    "Archives that were set aside whole, and have to be downloaded again.",
    (_ARCHIVE_NAME, Field("error", "string", "What went wrong while reading it.")),
)


def load_bulk_tree(deployment: Deployment, root: str, loaded_at: datetime) -> None:
    """Overwrite the bulk price table with the text files found recursively under ``root``."""
    bars_df = read_bulk_tree(deployment.spark, root).withColumn(
        "_ingested_at", F.lit(loaded_at)
    )
    # Rebalance so that thousands of small input files do not produce as many small output files.
    deployment.table(BULK_PRICES).replace(bars_df.hint("rebalance"))


def load_archives(deployment: Deployment, folder: str, loaded_at: datetime) -> None:
    """Overwrite the archive price table from the ZIP files in ``folder``, and record any unreadable archives."""
    bars_df, unreadable_df = extract_archives(list_archives(deployment.spark, folder))
    run_in_parallel(
        deployment.spark,
        lambda: deployment.table(ARCHIVE_PRICES).replace(
            bars_df.withColumn("_ingested_at", F.lit(loaded_at))
        ),
        lambda: deployment.table(UNREADABLE_ARCHIVES).replace(unreadable_df),
    )
