"""Dry-run reports showing how a pending load would change the stored data."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.download.screening import verdict
from closemark.functions.dates import date_key
from closemark.functions.numbers import is_finite, sum_or_zero
from closemark.functions.text import is_non_empty
from closemark.layers import silver
from closemark.layers.bronze import PRICE_KEY, TICKET_COLUMNS, TRADE_KEY
from closemark.layers.changes import (
    TRADE_TERMS,
    any_column_changed,
    compute_pnl_changes,
    revalidate,
    get_symbols_after_load,
)
from closemark.market.bars import has_valid_close
from closemark.operators.lookup import Lookup
from closemark.operators.merge import upsert
from closemark.scratch import materialize
from closemark.session import run_in_parallel
from closemark.sources import price_csv


class BronzeRows(NamedTuple):
    trades: DataFrame
    prices: DataFrame


def build_price_file_report(files: DataFrame, incoming_prices: DataFrame) -> DataFrame:
    """Classify each pending price file and count its suspect rows and the rows the load would store.

    The load also reads misnamed files and HTML pages, so review stored rows from any file not marked ``ok``.
    """
    name_parts = price_csv.parse_window_file_name("file_name")
    name_verdict = F.when(price_csv.is_hidden("file_name"), "hidden").when(
        name_parts.ticker == "", "misnamed"
    )
    verdicts = files.select(
        "file_name",
        name_verdict.otherwise(verdict(F.lit(200), F.col("content"))).alias("verdict"),
    )

    is_outside_window = ~date_key("date").between(
        name_parts.start_key, name_parts.end_key
    ) & (name_parts.ticker != "")
    bars = price_csv.parse_window_files(files).withColumnRenamed(
        "_source_file", "file_name"
    )
    parsed_counts = bars.groupBy("file_name").agg(
        F.count("*").alias("data_rows"),
        F.expr("count_if(date IS NULL OR close IS NULL) AS incomplete_rows"),
        F.count_if(is_outside_window).alias("rows_outside_window"),
    )
    stored_counts = incoming_prices.groupBy(
        F.col("_source_file").alias("file_name")
    ).agg(F.count("*").alias("stored_rows"))
    return (
        verdicts.join(parsed_counts, "file_name", "left")
        .join(stored_counts, "file_name", "left")
        .fillna(0)
    )


def find_key_collisions(raw_trades: DataFrame, tickets: DataFrame) -> DataFrame:
    """Find merge keys in a batch for which the load would keep one ticket and discard conflicting ones."""
    stored = Lookup.of_keys(tickets, TRADE_KEY).matching(
        raw_trades.select(*TICKET_COLUMNS)
    )
    combined = tickets.selectExpr(*TICKET_COLUMNS, "true AS in_batch").union(
        stored.selectExpr("*", "false")
    )
    variants = combined.groupBy(*TICKET_COLUMNS).agg(
        F.expr("count_if(in_batch) AS batch_copies"),
        F.expr("count_if(NOT in_batch) AS stored_copies"),
    )
    return (
        variants.groupBy(*TRADE_KEY)
        .agg(
            F.sum("batch_copies").alias("batch_rows"),
            F.sum("stored_copies").alias("stored_rows"),
            F.expr("count_if(batch_copies > 0) AS batch_variants"),
            F.expr("count(*) - 1 AS lost_variants"),
        )
        .filter("lost_variants > 0")
    )


def preview_quarantine_changes(
    raw_trades: DataFrame,
    raw_prices: DataFrame,
    incoming_trades: DataFrame,
    incoming_prices: DataFrame,
) -> DataFrame:
    """Return stored trades that a load would release from quarantine or remove from the clean table.

    Only resent trades and trades in newly priced symbols can change status, so only those are revalidated.
    """
    known_before, known_after = run_in_parallel(
        raw_trades.sparkSession,
        lambda: silver.known_symbols(raw_prices),
        lambda: silver.known_symbols(raw_prices.unionByName(incoming_prices)),
    )
    newly_priced = known_after.matching(
        known_before.missing(raw_trades.select("trade_id", "symbol"))
    )
    affected_ids = newly_priced.select("trade_id").union(
        incoming_trades.select("trade_id")
    )
    stored = materialize(
        Lookup.of_keys(
            affected_ids.filter(is_non_empty("trade_id")), ["trade_id"]
        ).matching(raw_trades)
    )
    resent = Lookup.of_keys(stored, ["trade_id"]).matching(incoming_trades)

    def get_current_versions(
        trades: DataFrame, known_symbols: Lookup, alias: str
    ) -> DataFrame:
        latest_versions = silver.get_latest_valid_versions(
            silver.validate_trades(trades, known_symbols)
        )
        return latest_versions.select(
            "trade_id", F.struct("version", "symbol", "book").alias(alias)
        )

    changes = (
        get_current_versions(stored, known_before, "old")
        .join(
            get_current_versions(upsert(stored, resent, TRADE_KEY), known_after, "new"),
            "trade_id",
            "full",
        )
        .filter("old IS NULL OR new IS NULL")
        .selectExpr(
            "trade_id",
            "if(old IS NULL, 'released', 'withdrawn') AS movement",
            "coalesce(old, new) AS live",
        )
        .select("trade_id", "movement", "live.*")
    )
    return known_before.attach(changes, "left").selectExpr(
        *changes.columns, "symbol_known IS NULL AS new_symbol"
    )


def preview_price_restatements(
    closes: DataFrame, incoming_prices: DataFrame, pnl: DataFrame
) -> DataFrame:
    """Return stored closes that a load would restate or invalidate, with the number of trades marked at each."""
    incoming_closes = incoming_prices.select(
        F.col("ticker").alias("symbol"),
        "date",
        F.when(has_valid_close(), F.col("close")).alias("new_close"),
    )
    trade_counts = pnl.groupBy("symbol", F.col("close_date").alias("date")).agg(
        F.count("*").alias("marked_trades")
    )
    return (
        closes.withColumnRenamed("close", "old_close")
        .join(incoming_closes, ["symbol", "date"])
        .filter("old_close IS DISTINCT FROM new_close")
        .join(trade_counts, ["symbol", "date"], "left")
        .fillna({"marked_trades": 0})
    )


def preview_pnl_impact(
    pnl: DataFrame, stored: BronzeRows, incoming: BronzeRows
) -> DataFrame:
    """Compute how a load would change each book's trade P&L, by cause. Non-finite amounts count as 0.

    A trade that changes book appears under both books, so each book's rows sum to its total P&L change.
    """
    merged = BronzeRows(*map(upsert, stored, incoming, [TRADE_KEY, PRICE_KEY]))
    symbols = get_symbols_after_load(
        silver.get_first_price_dates(stored.prices), incoming.prices
    )
    revalidated = revalidate(symbols, merged.trades, incoming.trades)
    changes = compute_pnl_changes(
        lambda _: pnl, lambda _: merged.prices, symbols, revalidated
    )
    cause = (
        F.when(F.isnull("old_symbol"), "added")
        .when(F.isnull("new_symbol"), "removed")
        .when(any_column_changed(TRADE_TERMS), "amended")
        .otherwise("marked_again")
    )
    unpivot = F.expr(
        "stack(2, old_symbol, old_book, -old_pnl, new_symbol, new_book, new_pnl) AS (symbol, book, amount)"
    )
    entries = changes.rows.select("trade_id", cause.alias("cause"), unpivot)
    return (
        entries.filter("symbol IS NOT NULL")
        .groupBy("book", "cause")
        .agg(
            F.count_distinct("trade_id").alias("trades"),
            sum_or_zero(F.when(is_finite("amount"), F.col("amount"))).alias(
                "pnl_change"
            ),
        )
    )
