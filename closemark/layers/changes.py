"""Compute incremental silver and gold changes by recomputing only the trades that a load can affect.

A P&L row holds all the terms of its trade, so a new price only requires re-marking that row. A trade's tickets
are reread and revalidated only if the load includes one of them, or if its symbol has become known. Trade and
price scans are pruned to the history that the load affects.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.functions.dates import (
    month_number,
    month_numbers_from,
    utc_date,
    utc_month_number,
)
from closemark.functions.text import is_non_empty
from closemark.layers import gold, silver
from closemark.operators.lookup import Lookup
from closemark.operators.ranking import deduplicate_by_precedence
from closemark.scratch import materialize_with_metrics
from closemark.sources.tables import PartitionFilter

TRADE_TERMS = ("book", "symbol", "side", "qty", "trade_price", "trade_date")
MARK = ("close_date", "close_price")

# Reads a table partitioned by month. It may prune the partitions that are not requested.
HistoryReader = Callable[[PartitionFilter], DataFrame]

_PNL_VALUES = (*TRADE_TERMS, *MARK, "signed_qty", "pnl")
_RECENT_DAYS = 14


class Revalidation(NamedTuple):
    """Affected trade ``ids``, all their revalidated tickets (``checked``), and their stored rows' month partitions."""

    ids: Lookup
    checked: DataFrame
    trade_months: PartitionFilter = None
    load_months: PartitionFilter = None


def get_symbols_after_load(
    known_symbols: DataFrame, loaded_prices: DataFrame
) -> Lookup:
    """Return every symbol with its ``first_date``, earliest repriced date (``first_day``) and ``is_new`` flag."""
    loaded = loaded_prices.filter(is_non_empty("ticker")).selectExpr(
        "ticker AS symbol", "date", "true AS loaded"
    )
    combined = (
        known_symbols.selectExpr("symbol", "first_date", "false")
        .toDF(*loaded.columns)
        .union(loaded)
    )
    symbols = combined.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.expr("min(if(loaded, date, NULL)) AS first_day"),
        F.expr("every(loaded) AS is_new"),
        F.expr(
            "every(loaded) OR min(date) IS DISTINCT FROM min(if(loaded, NULL, date)) AS is_changed"
        ),
        F.lit(True).alias("symbol_known"),
    )
    return Lookup(
        symbols,
        ["symbol"],
        new=F.count_if("is_new"),
        changed=F.count_if("is_changed"),
        **_earliest_date_aggs(),
    )


def revalidate(
    symbols: Lookup,
    raw_trades: DataFrame,
    loaded_trades: DataFrame | None = None,
    upserted: bool = True,
) -> Revalidation | None:
    """Revalidate the trades that have a newly loaded ticket or a ticket for a new symbol.

    ``raw_trades`` must contain the loaded tickets if they were ``upserted``. Appended tickets are unioned in
    without a lookup, so they are duplicated if ``raw_trades`` also contains them.
    """
    affected_ids = (
        raw_trades.limit(0) if loaded_trades is None else loaded_trades
    ).select("trade_id")
    if symbols.measured.new:
        affected_ids = affected_ids.union(
            symbols.part("is_new").matching(raw_trades).select("trade_id")
        )
    ids = Lookup.of_keys(affected_ids, ["trade_id"])
    if not ids.count:
        return None
    tickets = ids.matching(raw_trades)
    if loaded_trades is not None and not upserted:
        tickets = tickets.unionByName(loaded_trades)
    validated, months = materialize_with_metrics(
        silver.validate_trades(tickets, symbols),
        traded=F.collect_set(utc_month_number("ts_cast")),
        loaded=F.collect_set(utc_month_number("_ingested_at")),
    )
    # An upsert overwrites the old ticket, so its rows' month partitions are unknown and pruning is not possible.
    return (
        Revalidation(ids, validated)
        if upserted and loaded_trades is not None
        else Revalidation(ids, validated, *months)
    )


def compute_pnl_changes(
    read_pnl: HistoryReader,
    read_raw_prices: HistoryReader,
    symbols: Lookup,
    revalidation: Revalidation | None,
) -> Lookup:
    """Return each trade whose P&L row changed, with its ``old_`` and ``new_`` values (null on a missing side).

    ``read_raw_prices`` must already include the load, and ``read_pnl`` must reflect the state just before it.
    """
    stored_columns = [
        "trade_id",
        *TRADE_TERMS,
        *(f"{name} AS old_{name}" for name in _PNL_VALUES),
    ]
    start_dates = symbols.part("first_day IS NOT NULL", "first_date", "first_day")
    recent_pnl = _read_history_since(
        read_pnl, "trade_date", start_dates.measured.earliest_day
    )
    candidates = (
        start_dates.attach(recent_pnl)
        .filter("trade_date >= first_day")
        .selectExpr(*stored_columns)
    )
    if revalidation:
        current_trades = gold.select_execution_columns(
            silver.clean_trades(revalidation.checked)
        )
        stored_pnl = (
            revalidation.ids.matching(read_pnl(revalidation.trade_months))
            .selectExpr(*stored_columns)
            .drop(*TRADE_TERMS)
        )
        candidates = revalidation.ids.missing(candidates).unionByName(
            current_trades.join(stored_pnl, "trade_id", "full")
        )
        trade_dates = silver.filter_valid_rows(revalidation.checked).select(
            "symbol", utc_date("ts_cast").alias("first_day")
        )
        symbol_dates = symbols.rows.unionByName(
            trade_dates, allowMissingColumns=True
        ).groupBy("symbol")
        symbol_dates = symbol_dates.agg(
            *(F.min(name).alias(name) for name in ("first_date", "first_day"))
        )
        start_dates = Lookup(
            symbol_dates.filter("first_day IS NOT NULL"),
            ["symbol"],
            **_earliest_date_aggs(),
        )

    marked = gold.with_pnl(
        candidates, _get_candidate_marks(start_dates, read_raw_prices)
    )
    comparison = marked.withColumnsRenamed(
        {name: f"new_{name}" for name in _PNL_VALUES}
    )
    return Lookup(
        comparison.filter(any_column_changed([*TRADE_TERMS, *MARK])),
        ["trade_id"],
        amended=F.count_if(any_column_changed(TRADE_TERMS)),
        old_months=F.collect_set(
            F.when(F.col("old_symbol").isNotNull(), month_number("old_trade_date"))
        ),
    )


def any_column_changed(columns: Sequence[str]) -> Column:
    return F.expr(
        " OR ".join(f"old_{name} IS DISTINCT FROM new_{name}" for name in columns)
    )


def select_change_side(changes: DataFrame, side: str) -> DataFrame:
    """Return the ``old`` or the ``new`` P&L rows of a change set."""
    side_rows = changes.filter(f"{side}_symbol IS NOT NULL")
    return side_rows.selectExpr(
        "trade_id", *(f"{side}_{name} AS {name}" for name in _PNL_VALUES)
    )


def _earliest_date_aggs() -> dict[str, Column]:
    return {
        "earliest_day": F.min(F.unix_date("first_day")),
        "earliest_price": F.min(F.unix_date("first_date")),
    }


def _read_history_since(
    read_history: HistoryReader, date_column: str, start_epoch_day: int | None
) -> DataFrame:
    """Read rows from ``start_epoch_day`` on, or no rows if it is None. A date literal allows predicate pushdown."""
    if start_epoch_day is None:
        return read_history(()).limit(0)
    return read_history(month_numbers_from(start_epoch_day)).filter(
        F.col(date_column) >= F.date_from_unix_date(F.lit(start_epoch_day))
    )


def _get_candidate_marks(
    start_dates: Lookup, read_raw_prices: HistoryReader
) -> DataFrame:
    """Return each symbol's latest price on or before its ``first_day``, and its prices for all later dates.

    The as-of price is nearly always within the lookback window. Older history is read only for symbols without
    one there, such as halted symbols.
    """
    earliest_day = start_dates.measured.earliest_day
    earliest_price_day = start_dates.measured.earliest_price
    lookback_start = (
        None
        if None in (earliest_day, earliest_price_day)
        else earliest_day - _RECENT_DAYS
    )
    prices = start_dates.attach(
        silver.usable_prices(
            _read_history_since(read_raw_prices, "date", lookback_start)
        )
    )
    if lookback_start is not None and earliest_price_day < lookback_start:
        covered_symbols = prices.filter("date <= first_day").select("symbol").distinct()
        symbols_with_history = start_dates.rows.filter(
            F.unix_date("first_date") < lookback_start
        )
        uncovered_symbols = Lookup(
            symbols_with_history.join(covered_symbols, "symbol", "left_anti"),
            ["symbol"],
        )
        if uncovered_symbols.count:
            older_prices = silver.usable_prices(read_raw_prices(None)).filter(
                F.unix_date("date") < lookback_start
            )
            prices = prices.union(uncovered_symbols.attach(older_prices))
    candidates = prices.selectExpr(
        "symbol",
        "date",
        "close",
        "_bronze_ingested_at",
        "greatest(date, first_day) AS slot",
    )
    return deduplicate_by_precedence(
        candidates, ["symbol", "slot"], ["date", "_bronze_ingested_at", "close"]
    )
