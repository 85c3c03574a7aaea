"""Incremental refresh of silver and gold that recomputes only the rows a bronze load can affect.

Both layers must have been up to date before the load. Otherwise, run the full silver and gold jobs instead.
A symbol is treated as new until it is in the known symbols table. That table is written last, so retrying an
interrupted refresh picks up the same work.
"""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.layers import gold, silver
from closemark.layers.changes import (
    TRADE_TERMS,
    Revalidation,
    any_column_changed,
    compute_pnl_changes,
    revalidate,
    select_change_side,
    get_symbols_after_load,
)
from closemark.layers.tables import (
    BRONZE_PRICES,
    BRONZE_TRADES,
    GOLD_PNL,
    GOLD_POSITIONS,
    SILVER_PRICES,
    SILVER_QUARANTINE,
    SILVER_TRADES,
)
from closemark.operators.lookup import Lookup
from closemark.plans.deployment import Deployment, with_processing_timestamp
from closemark.plans.gold_job import rebuild_gold
from closemark.plans.silver_job import (
    KNOWN_SYMBOLS,
    publish_rejection_summary,
    rebuild_silver,
)
from closemark.session import run_in_parallel
from closemark.sources.tables import StoredTable, TableSpec, PartitionFilter


class Load(NamedTuple):
    """Impact of a load: its ``prices``, all ``symbols`` known after it, and the trades to revalidate (``again``)."""

    prices: DataFrame
    symbols: Lookup
    again: Revalidation | None


def compute_load_impact(
    deployment: Deployment, prices: DataFrame, trades: DataFrame | None = None
) -> Load:
    """Compute the impact of rows just upserted into bronze, as input to both the silver and gold refreshes."""
    symbols = get_symbols_after_load(deployment.table(KNOWN_SYMBOLS).read(), prices)
    if trades is None and not symbols.measured.new:
        return Load(prices, symbols, None)
    return Load(
        prices,
        symbols,
        revalidate(symbols, deployment.table(BRONZE_TRADES).read(), trades),
    )


def build_if_absent(deployment: Deployment, processed_at: datetime) -> bool:
    """Build silver and gold in full unless they already exist. Return whether a build ran."""
    if all(
        deployment.table(spec).exists()
        for spec in (KNOWN_SYMBOLS, GOLD_PNL, GOLD_POSITIONS)
    ):
        return False
    rebuild(deployment, processed_at)
    return True


def rebuild(deployment: Deployment, processed_at: datetime) -> None:
    rebuild_silver(deployment, processed_at)
    rebuild_gold(deployment, processed_at)


def refresh_after_prices(
    deployment: Deployment, loaded_prices: DataFrame, processed_at: datetime
) -> None:
    """Propagate prices just upserted into bronze to silver and gold. This is idempotent.

    If those layers do not exist yet, they are built in full.
    """
    if not build_if_absent(deployment, processed_at):
        _refresh_layers(
            deployment, compute_load_impact(deployment, loaded_prices), processed_at
        )


def catch_up(deployment: Deployment, since: datetime, processed_at: datetime) -> None:
    """Propagate all rows ingested into bronze at or after ``since`` to silver and gold.

    The period may cover several loads whose runs were interrupted at any point. A rebuild started in that period is
    rerun. Positions that a refresh wrote or could have deleted in that period are recomputed, because they may be
    inconsistent with the P&L table.
    """
    if (
        not deployment.table(KNOWN_SYMBOLS)
        .read()
        .filter(F.col("rebuilt_at") >= since)
        .isEmpty()
    ):
        rebuild(deployment, processed_at)
    elif not build_if_absent(deployment, processed_at):
        bronze_dfs = (
            deployment.table(spec).read() for spec in (BRONZE_PRICES, BRONZE_TRADES)
        )
        load = compute_load_impact(
            deployment,
            *(df.filter(F.col("_ingested_at") >= since) for df in bronze_dfs)
        )
        positions = deployment.table(GOLD_POSITIONS).read()
        extra_position_keys = positions.filter(
            F.col("_gold_processed_at") >= since
        ).select(*gold.POSITION_KEY)
        if load.again:
            extra_position_keys = extra_position_keys.union(
                silver.filter_valid_rows(load.again.checked).select(*gold.POSITION_KEY)
            )
        _refresh_layers(deployment, load, processed_at, extra_position_keys)
        publish_rejection_summary(deployment)


def refresh_silver(deployment: Deployment, load: Load, processed_at: datetime) -> None:
    """Incrementally update silver to match a full rebuild. A loaded row with no close deletes the price for its key."""

    def update_table(
        spec: TableSpec,
        stale_keys: Lookup,
        df: DataFrame,
        partition_filter: PartitionFilter,
    ) -> None:
        deployment.table(spec).replace_keys(
            stale_keys,
            with_processing_timestamp(df, spec, processed_at),
            partition_filter,
        )

    def update_prices() -> None:
        keys = load.prices.selectExpr("ticker AS symbol", "date")
        stale_keys = Lookup(
            keys, keys.columns, within=SILVER_PRICES.partitions_of(keys.columns)
        )
        update_table(
            SILVER_PRICES,
            stale_keys,
            silver.usable_prices(load.prices),
            stale_keys.measured.within,
        )

    updates = [update_prices]
    if load.again:
        trade_ids, checked_trades, trade_months, load_months = load.again
        updates.append(
            partial(
                update_table,
                SILVER_TRADES,
                trade_ids,
                silver.clean_trades(checked_trades),
                trade_months,
            )
        )
        updates.append(
            partial(
                update_table,
                SILVER_QUARANTINE,
                trade_ids,
                silver.get_quarantined_trades(checked_trades),
                load_months,
            )
        )
    run_in_parallel(deployment.spark, *updates)


def refresh_gold(
    deployment: Deployment,
    load: Load,
    processed_at: datetime,
    extra_position_keys: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update both gold tables to match a full rebuild and return the P&L changes.

    Changes are detected against the P&L table, so it is written last: a retry detects the same changes after an
    interrupted run and none after a completed one. Positions in ``extra_position_keys`` are always recomputed.
    """
    pnl_table = deployment.table(GOLD_PNL)
    changes = compute_pnl_changes(
        pnl_table.read, deployment.table(BRONZE_PRICES).read, load.symbols, load.again
    )
    if changes.measured.amended or extra_position_keys is not None:
        _update_positions(deployment, changes, extra_position_keys, processed_at)
    update_pnl(pnl_table, changes, processed_at)
    return changes.rows.selectExpr(
        "trade_id",
        "CASE WHEN old_symbol IS NULL THEN 'insert' WHEN new_symbol IS NULL THEN 'delete' ELSE 'update' END"
        " AS change_type",
        "old_close_price",
        "new_close_price",
        "old_pnl",
        "new_pnl",
    )


def update_pnl(pnl_table: StoredTable, changes: Lookup, processed_at: datetime) -> None:
    """Apply inserts, updates and deletes to the P&L table. Unchanged rows keep their processing timestamps."""
    if changes.count or not pnl_table.exists():
        new_rows = with_processing_timestamp(
            select_change_side(changes.rows, "new"), GOLD_PNL, processed_at
        )
        pnl_table.replace_keys(changes, new_rows, changes.measured.old_months)


def upsert_known_symbols(known_symbols_table: StoredTable, symbols: Lookup) -> None:
    """Append symbols that are new or whose price history now starts earlier."""
    if symbols.measured.changed:
        known_symbols_table.append(
            symbols.rows.filter("is_changed").withColumn("rebuilt_at", F.lit(None))
        )


def _refresh_layers(
    deployment: Deployment,
    load: Load,
    processed_at: datetime,
    extra_position_keys: DataFrame | None = None,
) -> None:
    run_in_parallel(
        deployment.spark,
        lambda: refresh_gold(deployment, load, processed_at, extra_position_keys),
        lambda: refresh_silver(deployment, load, processed_at),
    )
    upsert_known_symbols(deployment.table(KNOWN_SYMBOLS), load.symbols)


def _update_positions(
    deployment: Deployment,
    changes: Lookup,
    extra_position_keys: DataFrame | None,
    processed_at: datetime,
) -> None:
    """Recompute positions with added, removed or amended trades. Delete those that have no trades left."""
    amended = changes.rows.filter(any_column_changed(TRADE_TERMS))
    keys = (
        select_change_side(amended, "old")
        .union(select_change_side(amended, "new"))
        .select(*gold.POSITION_KEY)
    )
    keys = keys if extra_position_keys is None else keys.union(extra_position_keys)
    affected_keys = Lookup(
        keys.distinct(), keys.columns, within=GOLD_POSITIONS.partitions_of(keys.columns)
    )
    if affected_keys.count:
        unchanged_trades = changes.missing(
            affected_keys.matching(deployment.table(GOLD_PNL).read())
        )
        current_trades = unchanged_trades.unionByName(
            affected_keys.matching(select_change_side(changes.rows, "new")),
            allowMissingColumns=True,
        )
        positions = gold.positions(
            current_trades.withColumnRenamed("trade_price", "price")
        )
        new_rows = with_processing_timestamp(positions, GOLD_POSITIONS, processed_at)
        deployment.table(GOLD_POSITIONS).replace_keys(
            affected_keys, new_rows, affected_keys.measured.within
        )
