"""Booking quality reports for valid trades: corrections, late arrivals and likely errors that pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.dates import utc_date
from closemark.functions.numbers import is_finite
from closemark.layers import gold, silver
from closemark.layers.bronze import LOAD_PRECEDENCE, TICKET_COLUMNS, TRADE_KEY
from closemark.operators.lookup import Lookup
from closemark.operators.running import last_before, min_after, with_running_aggregates

MICROS_PER_SECOND = 1_000_000


def get_valid_versions(checked_trades: DataFrame) -> DataFrame:
    """Return one typed row per valid trade version, with its earliest ingestion time as ``first_seen``."""
    latest_record = F.max(
        F.struct(*LOAD_PRECEDENCE, "qty_cast", "price_cast", "ts_cast")
    )
    versions = (
        silver.filter_valid_rows(checked_trades)
        .groupBy(*TRADE_KEY)
        .agg(latest_record.alias("winner"), F.min("_ingested_at").alias("first_seen"))
        .select(*TRADE_KEY, "winner.*", "first_seen")
    )
    return silver.to_clean_trade_schema(versions, "first_seen").select(
        *TICKET_COLUMNS, "first_seen"
    )


def build_version_history(checked_trades: DataFrame) -> DataFrame:
    """Return each valid version with its quantity and price changes and the time a higher version first arrived.

    ``superseded_at`` is null for the current version, and precedes ``first_seen`` for out-of-order versions.
    """
    history = with_running_aggregates(
        get_valid_versions(checked_trades),
        ["trade_id"],
        ["version"],
        superseded_at=min_after(F.col("first_seen")),
        previous=last_before(F.struct("qty", "price")),
    )
    changes = {
        "qty_change": F.expr("qty - previous.qty"),
        "price_change": F.expr("price - previous.price"),
    }
    return history.withColumns(changes).drop("previous")


def compute_correction_impact(
    checked_trades: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the P&L change per book between the first and latest valid versions of corrected trades.

    Unbiased errors should raise and lower P&L about equally often. Each trade is attributed to the book of its
    latest version, and its change is zero unless both versions have a finite P&L.
    """
    terms = F.struct(
        "version",
        "book",
        "symbol",
        "side",
        "qty",
        F.col("price").alias("trade_price"),
        "trade_date",
    )
    first_and_latest = (
        get_valid_versions(checked_trades)
        .withColumn("trade_date", utc_date("trade_ts"))
        .groupBy("trade_id")
        .agg(F.min(terms).alias("original"), F.max(terms).alias("live"))
        .filter("original.version < live.version")
        .selectExpr(
            "trade_id",
            "live.book AS live_book",
            "stack(2, -1, original, 1, live) AS (direction, terms)",
        )
        .select("trade_id", "live_book", "direction", "terms.*")
    )
    difference = F.sum(F.col("direction") * F.col("pnl"))
    pnl_change = F.when(
        (F.count("pnl") == 2) & is_finite(difference), difference
    ).otherwise(0.0)
    trades = (
        gold.with_pnl(first_and_latest, prices)
        .groupBy("trade_id", "live_book")
        .agg(pnl_change.alias("change"))
    )
    return trades.groupBy(F.col("live_book").alias("book")).agg(
        F.count("*").alias("corrected_trades"),
        F.expr("count_if(change > 0) AS raised"),
        F.expr("count_if(change < 0) AS lowered"),
        F.sum("change").alias("net_change"),
        F.sum(F.abs("change")).alias("gross_change"),
    )


def summarize_late_arrivals(trades: DataFrame, raw_trades: DataFrame) -> DataFrame:
    """Summarize, per book, the lag in days from execution to each trade's first ingested row, valid or not."""
    arrivals = raw_trades.groupBy("trade_id").agg(
        utc_date(F.min("_ingested_at")).alias("arrived_on")
    )
    lags = trades.join(arrivals, "trade_id").select(
        "book", F.datediff("arrived_on", "trade_date").alias("days")
    )
    return lags.groupBy("book").agg(
        F.count("*").alias("trades"),
        F.expr("count_if(days <= 0) AS same_day"),
        F.expr("count_if(days = 1) AS next_day"),
        F.expr("count_if(days BETWEEN 2 AND 7) AS within_week"),
        F.expr("count_if(days > 7) AS later"),
        F.max("days").alias("max_lag_days"),
    )


def find_double_bookings(trades: DataFrame, within_seconds: float = 5) -> DataFrame:
    """Find trades that closely follow one with a different ID but the same book, symbol, side, quantity and price."""
    keys = ["book", "symbol", "side", "qty", "price"]
    events = trades.select(*keys, "trade_id", F.unix_micros("trade_ts").alias("micros"))
    lagged = with_running_aggregates(
        events,
        keys,
        ["micros", "trade_id"],
        earlier=last_before(F.struct("trade_id", "micros")),
    )
    return lagged.selectExpr(
        "trade_id",
        "earlier.trade_id AS earlier_trade_id",
        "book",
        "symbol",
        "qty",
        "price",
        "micros - earlier.micros AS gap_micros",
    ).filter(F.col("gap_micros") <= within_seconds * MICROS_PER_SECOND)


def find_off_market_trades(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Find trades priced outside the day's low-high range. Bars with an invalid range are ignored."""
    valid_bars = bars.filter(F.expr("low > 0 AND low <= high") & is_finite("high"))
    range_lookup = Lookup(
        valid_bars.selectExpr("symbol", "date AS trade_date", "low", "high"),
        ["symbol", "trade_date"],
    )
    return (
        range_lookup.attach(
            trades.select("trade_id", "book", "symbol", "trade_date", "price")
        )
        .filter("price < low OR price > high")
        .withColumn("deviation", F.expr("price / if(price < low, low, high) - 1"))
    )
