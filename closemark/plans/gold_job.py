"""Gold job: rebuild trade P&L and positions from the silver tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from closemark.audit.log import LayerMetrics
from closemark.layers import gold
from closemark.layers.tables import (
    GOLD_PNL,
    GOLD_POSITIONS,
    SILVER_PRICES,
    SILVER_TRADES,
)
from closemark.plans.deployment import Deployment
from closemark.session import run_in_parallel


@dataclass(frozen=True)
class GoldCounts:
    """Row counts from the stored tables. ``pnl_no_close_match`` counts trades with no matching close price."""

    clean_trades: int
    pnl_rows: int
    pnl_no_close_match: int
    positions_rows: int

    @classmethod
    def of(cls, row_counts: Mapping[str, int]) -> "GoldCounts":
        """Build from ``row_counts``, raising if the P&L row count differs from the clean trade count."""
        counts = cls(
            row_counts[SILVER_TRADES.name],
            row_counts[GOLD_PNL.name],
            row_counts["unmarked"],
            row_counts[GOLD_POSITIONS.name],
        )
        if counts.pnl_rows != counts.clean_trades:
            raise RuntimeError(
                f"{counts.clean_trades} clean trades gave {counts.pnl_rows} P&L rows."
            )
        return counts

    @property
    def metrics(self) -> LayerMetrics:
        return LayerMetrics(
            rows_in=self.clean_trades, rows_out=self.pnl_rows + self.positions_rows
        )


def run_gold(deployment: Deployment, processed_at: datetime) -> GoldCounts:
    """Overwrite both gold tables and reconcile row counts with silver."""
    rebuild_gold(deployment, processed_at)
    return GoldCounts.of(
        deployment.count(
            SILVER_TRADES, GOLD_PNL, GOLD_POSITIONS, unmarked=unmarked(deployment)
        )
    )


def rebuild_gold(deployment: Deployment, processed_at: datetime) -> None:
    """Rebuild both gold tables. Clean trades are already partitioned by month, so P&L is written without a shuffle."""
    readers = (
        partial(deployment.read, spec) for spec in (SILVER_TRADES, SILVER_PRICES)
    )
    trades_df, prices_df = run_in_parallel(deployment.spark, *readers)

    def publish_pnl() -> None:
        deployment.overwrite(
            GOLD_PNL,
            gold.trade_pnl(trades_df, prices_df, stored=True),
            processed_at,
            arranged=True,
        )

    run_in_parallel(
        deployment.spark,
        publish_pnl,
        lambda: deployment.overwrite(
            GOLD_POSITIONS, gold.positions(trades_df), processed_at
        ),
    )


def unmarked(deployment: Deployment) -> DataFrame:
    return deployment.table(GOLD_PNL).read().filter("close_price IS NULL")
