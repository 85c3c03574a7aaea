"""Inputs for reports and dry runs: a live deployment, or a data folder with a copy of its input tables."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from closemark.layers import bronze, gold, silver, tables
from closemark.market import bars
from closemark.operators.lookup import Lookup
from closemark.plans.deployment import Deployment
from closemark.quality import completeness
from closemark.scratch import materialize
from closemark.session import create_local_df, utc_now
from closemark.sources import price_csv
from closemark.sources.folders import Folder
from closemark.sources.landing import read_files
from closemark.sources.schemas import INPUT_TABLE_SCHEMAS
from closemark.sources.tables import TableSpec

# Default ingestion timestamp for a data folder's pending price files and trades.
DEFAULT_RUN_TIME = datetime(2026, 1, 10, 7, tzinfo=timezone.utc)


def open_snapshot(spark: SparkSession, folder: str) -> "Snapshot":
    """Open a snapshot of a deployment folder (``ROOT/CATALOG``) or a data folder."""
    location = Folder(spark, folder)
    if location.holds(tables.BRONZE_PRICES.layer):
        return LiveSnapshot(Deployment(spark, *location.address.rsplit("/", 1)))
    return Snapshot(spark, folder)


class Snapshot:
    """A data folder's input tables (``NAME.parquet``) and the silver and gold tables derived from them."""

    def __init__(
        self, spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_time = run_time

    def path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def stored_at(self, spec: TableSpec) -> Sequence[str]:
        """Return the paths of a bronze table or the run log, so a dry run can use it without copying."""
        return [self.path(spec.name)]

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    @cached_property
    def raw_trades(self) -> DataFrame:
        return self.read("trades_raw")

    @cached_property
    def raw_prices(self) -> DataFrame:
        return self.read("market_prices_raw")

    @cached_property
    def known_symbols(self) -> Lookup:
        return silver.known_symbols(self.raw_prices)

    @cached_property
    def checked_trades(self) -> DataFrame:
        return silver.validate_trades(self.raw_trades, self.known_symbols)

    @property
    def quarantine(self) -> DataFrame:
        return self._layer(
            tables.SILVER_QUARANTINE,
            lambda: silver.get_quarantined_trades(self.checked_trades),
        )

    @property
    def clean_trades(self) -> DataFrame:
        return self._layer(
            tables.SILVER_TRADES, lambda: silver.clean_trades(self.checked_trades)
        )

    @property
    def complete_trades(self) -> DataFrame:
        return completeness.complete_trades(self.clean_trades)

    @property
    def usable_prices(self) -> DataFrame:
        return self._layer(
            tables.SILVER_PRICES, lambda: silver.usable_prices(self.raw_prices)
        )

    @property
    def trade_pnl(self) -> DataFrame:
        return self._layer(
            tables.GOLD_PNL,
            lambda: gold.trade_pnl(self.clean_trades, self.usable_prices),
        )

    @property
    def positions(self) -> DataFrame:
        return self._layer(
            tables.GOLD_POSITIONS, lambda: gold.positions(self.clean_trades)
        )

    @property
    def bars(self) -> DataFrame:
        return bars.daily_bars(self.raw_prices)

    @property
    def closes(self) -> DataFrame:
        return bars.daily_closes(self.raw_prices)

    @property
    def returns(self) -> DataFrame:
        return bars.daily_returns(self.closes)

    @property
    def delivered_prices(self) -> DataFrame:
        """Rows from the pending price files, deduplicated by ticker and date, without validating the delivery."""
        return bronze.incoming_prices(
            price_csv.parse_window_files(self.read("price_files")), self.run_time
        )

    @cached_property
    def incoming_prices(self) -> DataFrame:
        """Rows to upsert from the pending price files. Like a real load, raises if no row has a ticker."""
        incoming_df = materialize(self.delivered_prices)
        bronze.require_tickers(
            incoming_df, f"The delivery that waits in {self.data_dir}"
        )
        return incoming_df

    @cached_property
    def incoming_trades(self) -> DataFrame:
        """Rows to upsert from the pending trade batch."""
        return materialize(
            bronze.incoming_trades(self.read("trade_batch"), self.run_time)
        )

    def _layer(self, spec: TableSpec, derive: Callable[[], DataFrame]) -> DataFrame:
        """Return a silver or gold table without processing timestamps. Data folders don't store these, so derive it."""
        return derive()


class LiveSnapshot(Snapshot):
    """A read-only view of a deployment. Published tables are read in place rather than recomputed.

    Pending price files come from the landing folder. Any other input, such as pending trade tickets, is
    empty unless the deployment folder contains it as ``NAME.parquet``.
    """

    def __init__(self, deployment: Deployment):
        super().__init__(deployment.spark, deployment.folder, utc_now())
        self.deployment = deployment

    def stored_at(self, spec: TableSpec) -> Sequence[str]:
        return self.deployment.table(spec).paths()

    def read(self, table_name: str) -> DataFrame:
        history_specs = {spec.name: spec for spec in tables.HISTORY_TABLES}
        if table_name in history_specs:
            return self.deployment.table(history_specs[table_name]).read()
        if table_name == "price_files":
            return read_files(self.spark, self.deployment.landing_folder)
        if Folder(self.spark, self.path(table_name)).exists():
            return super().read(table_name)
        return create_local_df(self.spark, [], INPUT_TABLE_SCHEMAS[table_name])

    def _layer(self, spec: TableSpec, derive: Callable[[], DataFrame]) -> DataFrame:
        table = self.deployment.table(spec)
        return (
            table.read().drop(*tables.PROCESSING_TIMESTAMP_COLUMNS)
            if table.exists()
            else derive()
        )
