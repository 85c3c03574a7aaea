"""Idempotent bronze job: upsert the landed price files and a batch of trade tickets."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.audit.log import LayerMetrics
from closemark.functions.text import is_non_empty
from closemark.layers import bronze, reports
from closemark.layers.tables import BRONZE_PRICES, BRONZE_TRADES
from closemark.plans.deployment import REPORTS, Deployment
from closemark.scratch import materialize_with_metrics
from closemark.session import run_in_parallel
from closemark.sources.price_csv import read_window_files
from closemark.sources.tables import Field, TableSpec

PRICE_COVERAGE = TableSpec(
    REPORTS,
    "price_coverage",
    "Rows and date range per ticker after the latest load.",
    (
        Field("ticker", "string", "Ticker as stored."),
        Field("row_count", "bigint", "Stored rows, repeats included."),
        Field("min_date", "date", "Earliest date."),
        Field("max_date", "date", "Latest date."),
    ),
)
RAW_TRADES_PROFILE = TableSpec(
    REPORTS,
    "raw_trades_profile",
    "How dirty the stored tickets are after the latest load.",
    (
        Field("total", "bigint", "Stored rows."),
        Field("bad_trade_id", "bigint", "Rows with a null or empty id."),
        Field("null_version", "bigint", "Rows without a version."),
        Field(
            "non_numeric_qty",
            "bigint",
            "Rows whose quantity is not spelled as a plain whole number.",
        ),
        Field(
            "non_numeric_price",
            "bigint",
            "Rows whose price is not spelled as a plain decimal.",
        ),
        Field(
            "unknown_symbol_rows", "bigint", "Rows that carry the placeholder symbol."
        ),
        Field("distinct_trade_ids", "bigint", "Different non-null ids."),
    ),
)


@dataclass(frozen=True)
class BronzeCounts:
    """Input row counts before deduplication, and total row counts of both tables after the load."""

    csv_rows: int
    batch_rows: int
    price_rows: int
    trade_rows: int

    @classmethod
    def of(cls, csv_rows: int, row_counts: Mapping[str, int]) -> "BronzeCounts":
        return cls(
            csv_rows,
            row_counts["tickets"],
            row_counts[BRONZE_PRICES.name],
            row_counts[BRONZE_TRADES.name],
        )

    @property
    def metrics(self) -> LayerMetrics:
        """Audit metrics. ``duplicates`` compares one batch with the full tables, so it is 0 once they exceed the batch size."""
        rows_in = self.csv_rows + self.batch_rows
        rows_out = self.price_rows + self.trade_rows
        return LayerMetrics(rows_in, rows_out, duplicates=max(rows_in - rows_out, 0))


def read_landed_prices(deployment: Deployment) -> tuple[DataFrame, int]:
    """Parse the landing folder once and return the price bars and their count. Raise if no row has a ticker."""
    bars_df = read_window_files(deployment.spark.read, deployment.landing_folder)
    bars_df, counts = materialize_with_metrics(
        bars_df, rows=F.count("*"), with_ticker=F.count_if(is_non_empty("ticker"))
    )
    if not counts.with_ticker:
        raise bronze.NoTickersError(deployment.landing_folder)
    return bars_df, counts.rows


def load_prices(
    deployment: Deployment, bars_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Upsert parsed price bars, creating the table if needed, and return the full table."""
    table = deployment.table(BRONZE_PRICES)
    table.upsert(bronze.incoming_prices(bars_df, loaded_at), bronze.PRICE_KEY)
    return table.read()


def load_trades(
    deployment: Deployment, tickets_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Upsert a batch of trade tickets, creating the table if needed, and return the full table."""
    table = deployment.table(BRONZE_TRADES)
    table.upsert(bronze.incoming_trades(tickets_df, loaded_at), bronze.TRADE_KEY)
    return table.read()


def run_bronze(
    deployment: Deployment, tickets_df: DataFrame, loaded_at: datetime
) -> BronzeCounts:
    """Load both bronze tables, publish their reports, and return the input and table row counts."""
    csv_rows = load_bronze_tables(deployment, tickets_df, loaded_at)
    publish_bronze_reports(deployment)
    return BronzeCounts.of(
        csv_rows, deployment.count(BRONZE_PRICES, BRONZE_TRADES, tickets=tickets_df)
    )


def load_bronze_tables(
    deployment: Deployment, tickets_df: DataFrame, loaded_at: datetime
) -> int:
    """Load both tables and return the landed price row count. Nothing is written if no price row has a ticker."""
    bars_df, csv_rows = read_landed_prices(deployment)
    run_in_parallel(
        deployment.spark,
        lambda: load_prices(deployment, bars_df, loaded_at),
        lambda: load_trades(deployment, tickets_df, loaded_at),
    )
    return csv_rows


def publish_bronze_reports(deployment: Deployment) -> None:
    prices_df, trades_df = (
        deployment.table(spec).read() for spec in (BRONZE_PRICES, BRONZE_TRADES)
    )
    run_in_parallel(
        deployment.spark,
        lambda: deployment.table(PRICE_COVERAGE).replace(
            reports.price_coverage(prices_df)
        ),
        lambda: deployment.table(RAW_TRADES_PROFILE).replace(
            reports.raw_trades_profile(trades_df)
        ),
    )
