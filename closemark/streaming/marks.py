"""Incrementally update trade P&L from the ticket and price streams."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closemark.functions.text import is_non_empty
from closemark.layers.changes import (
    compute_pnl_changes,
    revalidate,
    get_symbols_after_load,
)
from closemark.layers.tables import BRONZE_PRICES, BRONZE_TRADES, GOLD_PNL
from closemark.operators.lookup import Lookup
from closemark.plans.deployment import Deployment
from closemark.plans.refresh_job import upsert_known_symbols, update_pnl
from closemark.plans.silver_job import KNOWN_SYMBOLS
from closemark.scratch import materialize_with_metrics
from closemark.session import run_in_parallel, utc_now
from closemark.sources.schemas import RAW_PRICES_SCHEMA, RAW_TRADES_SCHEMA
from closemark.streaming.batches import AVAILABLE_NOW, Pace, start, state_on_disk

# Tracked separately: this stream does not update silver, so a later refresh must not treat its symbols as processed.
MARKED_SYMBOLS = replace(KNOWN_SYMBOLS, name="marked_symbols")


def start_trade_marks_stream(
    deployment: Deployment,
    trade_feed: str,
    price_feed: str,
    clock: Callable[[], datetime] = utc_now,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append both feeds to bronze, and recompute the P&L rows that each micro-batch can affect.

    A trade is revalued when a later or revised close applies to it. A ticket whose symbol has no
    price yet stays in bronze and is revalidated when the first price arrives. The two feeds run as one
    query, so the P&L table has a single writer. The state store tracks the load months of each trade's tickets,
    and only those bronze partitions are scanned for its earlier versions.
    """
    spark = deployment.spark
    output_specs = [BRONZE_TRADES, BRONZE_PRICES, GOLD_PNL, MARKED_SYMBOLS]
    trades_table, prices_table, pnl_table, symbols_table = map(
        deployment.table, output_specs
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_with_metrics(
            batch_df, load_months=F.collect_set("load_month")
        )
        tickets_df = batch_df.filter("is_trade").select(*BRONZE_TRADES.columns)
        bars_df = batch_df.filter("NOT is_trade").select(*BRONZE_PRICES.columns)
        prices_table.append(bars_df, batch_id)

        if not prices_table.belongs_to_stream(batch_id):
            bars_df = bars_df.union(
                _get_untracked_prices(prices_table.read(), symbols_table.read())
            )
        symbols = get_symbols_after_load(symbols_table.read(), bars_df)
        partitions = (
            metrics.load_months
            if trades_table.belongs_to_stream(batch_id) and not symbols.measured.new
            else None
        )
        # On replay, the table may already contain this batch's tickets. Duplicates do not change which version is live.
        existing_df, incoming_df = (
            df.filter(is_non_empty("trade_id"))
            for df in (trades_table.read(partitions), tickets_df)
        )
        revalidated, _ = run_in_parallel(
            spark,
            lambda: revalidate(symbols, existing_df, incoming_df, upserted=False),
            lambda: trades_table.append(tickets_df, batch_id),
        )
        update_pnl(
            pnl_table,
            compute_pnl_changes(
                pnl_table.read, prices_table.read, symbols, revalidated
            ),
            clock(),
        )
        upsert_known_symbols(symbols_table, symbols)

    trades_df = pace.feed(spark, trade_feed, RAW_TRADES_SCHEMA).withColumn(
        "is_trade", F.lit(True)
    )
    prices_df = pace.feed(spark, price_feed, RAW_PRICES_SCHEMA).withColumn(
        "is_trade", F.lit(False)
    )
    by_trade = trades_df.filter(is_non_empty("trade_id")).groupBy("trade_id")
    load_months_df = by_trade.agg(
        F.explode(BRONZE_TRADES.partitions_of(trades_df.columns)).alias("load_month")
    )
    stream_df = trades_df.unionByName(prices_df, allowMissingColumns=True)
    with state_on_disk(spark):
        stream_df = stream_df.unionByName(
            load_months_df.drop("trade_id"), allowMissingColumns=True
        )
        return start(
            deployment, "trade_marks", stream_df, process_batch, output_specs, pace
        )


def _get_untracked_prices(
    raw_prices_df: DataFrame, known_symbols_df: DataFrame
) -> DataFrame:
    """Return prices written by other jobs for symbols new to the stream, or dated before a symbol's first known date."""
    first_dates_df = known_symbols_df.groupBy(F.col("symbol").alias("ticker")).agg(
        F.min("first_date").alias("first_date")
    )
    joined_df = Lookup(
        first_dates_df.withColumn("is_known", F.lit(True)), ["ticker"]
    ).attach(raw_prices_df, "left")
    untracked_df = joined_df.filter(
        "is_known IS NULL OR least(date, first_date) IS DISTINCT FROM first_date"
    )
    return untracked_df.select(*raw_prices_df.columns)
