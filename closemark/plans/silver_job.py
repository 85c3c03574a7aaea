"""The silver job: rebuild usable prices, clean trades and the quarantine from the bronze tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.audit.log import LayerMetrics
from closemark.layers import reports, silver
from closemark.layers.tables import (
    BRONZE_PRICES,
    BRONZE_TRADES,
    SILVER_PRICES,
    SILVER_QUARANTINE,
    SILVER_TRADES,
    SYMBOL,
)
from closemark.operators.lookup import Lookup
from closemark.plans.deployment import REPORTS, STATE, Deployment
from closemark.session import run_in_parallel
from closemark.sources.tables import Field, TableSpec

REJECTION_SUMMARY = TableSpec(
    REPORTS,
    "rejection_summary",
    "Quarantined rows per combination of reasons after the latest run.",
    (
        Field("rejection_reason", "string", "Names of all the broken rules."),
        Field("row_count", "bigint", "Quarantined rows, repeats included."),
    ),
)
KNOWN_SYMBOLS = TableSpec(
    STATE,
    "known_symbols",
    "The symbols that the stored trades have been validated against. Of a symbol's rows the earliest counts.",
    (
        SYMBOL,
        Field("first_date", "date", "Date of the symbol's earliest bar."),
        Field(
            "rebuilt_at",
            "timestamp",
            "Time of the rebuild that wrote the row; null if a refresh added it.",
        ),
    ),
)

_COUNTED_TABLES = (
    BRONZE_PRICES,
    SILVER_PRICES,
    BRONZE_TRADES,
    SILVER_QUARANTINE,
    SILVER_TRADES,
)


@dataclass(frozen=True)
class SilverCounts:
    """Bronze-to-silver reconciliation counts. Each trade row is quarantined, dropped as a duplicate, or clean."""

    prices_rows_in: int
    prices_rows_out: int
    trades_rows_in: int
    trades_rows_quarantined: int
    trades_rows_pre_dedup: int
    trades_rows_deduped: int
    trades_rows_out: int

    @classmethod
    def of(cls, row_counts: Mapping[str, int]) -> "SilverCounts":
        prices_in, prices_out, trades_in, quarantined_count, clean_count = (
            row_counts[spec.name] for spec in _COUNTED_TABLES
        )
        valid_count = trades_in - quarantined_count
        return cls(
            prices_in,
            prices_out,
            trades_in,
            quarantined_count,
            valid_count,
            valid_count - clean_count,
            clean_count,
        )

    @property
    def metrics(self) -> LayerMetrics:
        return LayerMetrics(
            rows_in=self.prices_rows_in + self.trades_rows_in,
            rows_out=self.prices_rows_out + self.trades_rows_out,
            rejects=self.trades_rows_quarantined,
            duplicates=self.trades_rows_deduped,
        )


def publish_known_symbols(deployment: Deployment, processed_at: datetime) -> Lookup:
    """Write and return the symbols found in bronze prices. Raise an error if there are none."""
    known_symbols = silver.build_known_symbols_lookup(
        silver.get_first_price_dates(deployment.table(BRONZE_PRICES).read())
    )
    deployment.table(KNOWN_SYMBOLS).replace(
        known_symbols.rows.withColumn("rebuilt_at", F.lit(processed_at))
    )
    return known_symbols


def publish_prices(deployment: Deployment, processed_at: datetime) -> None:
    prices = silver.usable_prices(deployment.table(BRONZE_PRICES).read())
    deployment.overwrite(SILVER_PRICES, prices, processed_at, arranged=True)


def publish_quarantine(
    deployment: Deployment, checked_trades: DataFrame, processed_at: datetime
) -> None:
    deployment.overwrite(
        SILVER_QUARANTINE,
        silver.get_quarantined_trades(checked_trades),
        processed_at,
        arranged=True,
    )


def publish_clean_trades(
    deployment: Deployment, checked_trades: DataFrame, processed_at: datetime
) -> None:
    deployment.overwrite(
        SILVER_TRADES, silver.clean_trades(checked_trades), processed_at
    )


def publish_rejection_summary(deployment: Deployment) -> None:
    deployment.table(REJECTION_SUMMARY).replace(
        reports.rejection_summary(deployment.table(SILVER_QUARANTINE).read())
    )


def run_silver(deployment: Deployment, processed_at: datetime) -> SilverCounts:
    """Overwrite the three silver tables, write the rejection summary and return reconciliation counts."""
    rebuild_silver(deployment, processed_at)
    return SilverCounts.of(deployment.count(*_COUNTED_TABLES))


def rebuild_silver(deployment: Deployment, processed_at: datetime) -> None:
    """Rebuild silver. Validation runs once per output, as a second scan is cheaper than caching all checked trades."""
    known_symbols = publish_known_symbols(deployment, processed_at)
    checked_trades = silver.validate_trades(
        deployment.table(BRONZE_TRADES).read(), known_symbols
    )

    def publish_quarantine_and_summary() -> None:
        publish_quarantine(deployment, checked_trades, processed_at)
        publish_rejection_summary(deployment)

    run_in_parallel(
        deployment.spark,
        lambda: publish_clean_trades(deployment, checked_trades, processed_at),
        publish_quarantine_and_summary,
        lambda: publish_prices(deployment, processed_at),
    )
