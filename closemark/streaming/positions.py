"""Maintain live positions from a ticket feed by adding each trade's latest version and retracting the superseded one.

Subtracting from a floating-point total is inexact. A mistyped price of 1e18, or NaN, would permanently
corrupt the total, even after a correction. Position totals are therefore bucketed by the magnitude of
each trade's notional, and a bucket with no remaining trades is dropped along with its rounding error.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closemark.functions.numbers import is_finite
from closemark.layers import gold, silver
from closemark.layers.gold import POSITION_KEY, POSITION_TOTALS, QTY_TOTAL_TYPE
from closemark.layers.tables import BOOK, BRONZE_TRADES, GOLD_POSITIONS, SYMBOL
from closemark.operators.lookup import Lookup
from closemark.plans.deployment import STATE, Deployment, with_processing_timestamp
from closemark.session import utc_now
from closemark.sources.schemas import RAW_TRADES_SCHEMA
from closemark.sources.tables import Field, TableSpec
from closemark.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    stream_latest_records,
    start,
    state_on_disk,
    with_superseded_rows,
)

_LEDGER_KEY = (*POSITION_KEY, "magnitude")

LIVE_VERSIONS = TableSpec(
    STATE,
    "live_versions",
    "Each trade's live ticket, kept so that it can be taken back.",
    BRONZE_TRADES.fields,
    BRONZE_TRADES.partitioning,
)
POSITION_LEDGER = TableSpec(
    STATE,
    "position_ledger",
    "Totals of the live trades per position and magnitude of notional.",
    (
        BOOK,
        SYMBOL,
        Field(
            "magnitude",
            "double",
            "Power of 1,000 of the notional; the notional itself if null or not finite.",
        ),
        Field("net_qty", QTY_TOTAL_TYPE, "Shares bought minus shares sold."),
        Field("gross_qty", QTY_TOTAL_TYPE, "Shares bought plus shares sold."),
        Field("notional", "double", "Total of quantity times price."),
        Field("trade_count", "bigint", "Live trades."),
    ),
    GOLD_POSITIONS.partitioning,
)


def keep_positions(
    deployment: Deployment,
    feed: str,
    known: Lookup,
    clock: Callable[[], datetime] = utc_now,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that updates the gold positions to reflect all tickets received so far."""
    output_specs = [LIVE_VERSIONS, POSITION_LEDGER, GOLD_POSITIONS]
    versions_table, ledger_table, positions_table = map(deployment.table, output_specs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df, superseded = with_superseded_rows(
            versions_table, batch_df, ["trade_id"]
        )
        entries = _build_ledger_entries(latest_df, 1).union(
            _build_ledger_entries(superseded.rows, -1)
        )
        entries = Lookup(
            entries, POSITION_KEY, within=GOLD_POSITIONS.partitions_of(POSITION_KEY)
        )
        partitions = entries.measured.within

        balances_df = _totals(
            entries.matching(ledger_table.read(partitions)).union(entries.rows),
            _LEDGER_KEY,
        )
        ledger_table.replace_keys(
            entries, balances_df.filter("trade_count > 0"), partitions, batch_id
        )
        positions_df = _aggregate_positions(
            entries.matching(ledger_table.read(partitions))
        )
        positions_table.replace_keys(
            entries,
            with_processing_timestamp(positions_df, GOLD_POSITIONS, clock()),
            partitions,
        )
        versions_table.replace_keys(
            superseded, latest_df, superseded.measured.within, batch_id
        )

    valid_df = silver.filter_valid_rows(
        silver.validate_trades(
            pace.feed(deployment.spark, feed, RAW_TRADES_SCHEMA), known
        )
    )
    stream_df = stream_latest_records(valid_df, ["trade_id"], silver.VERSION_PRECEDENCE)
    with state_on_disk(deployment.spark):
        return start(
            deployment, "live_positions", stream_df, process_batch, output_specs, pace
        )


def _build_ledger_entries(tickets_df: DataFrame, sign: int) -> DataFrame:
    trades_df = silver.to_clean_trade_schema(silver.with_parsed_values(tickets_df))
    notional = F.col("qty") * F.col("price")
    magnitude = F.when(is_finite(notional), F.floor(F.log10(notional) / 3)).otherwise(
        notional
    )
    totals_df = gold.aggregate_positions(
        trades_df.withColumn("magnitude", magnitude), _LEDGER_KEY
    )
    return totals_df.withColumns({name: F.col(name) * sign for name in POSITION_TOTALS})


def _totals(entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return entries_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in POSITION_TOTALS)
    )


def _aggregate_positions(ledger_df: DataFrame) -> DataFrame:
    notional = F.when(is_finite("magnitude"), F.col("notional")).otherwise(
        F.col("magnitude")
    )
    totals_df = _totals(ledger_df.withColumn("notional", notional), POSITION_KEY)
    # Quantities are positive, so a gross quantity of 0 means every remaining trade has a null quantity.
    quantities = {
        name: F.when(F.col("gross_qty") > 0, F.col(name))
        for name in ("net_qty", "gross_qty")
    }
    return gold.with_average_price(totals_df.withColumns(quantities))
