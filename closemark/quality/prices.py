"""Data quality checks for prices, which the silver layer does not validate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.numbers import is_finite, sum_or_zero
from closemark.layers.bronze import PRICE_KEY
from closemark.market.bars import filter_valid_prices
from closemark.operators.lookup import Lookup
from closemark.operators.ranking import deduplicate_by_precedence
from closemark.operators.rules import Rule, failed_rule_names
from closemark.scratch import materialize

PRICE_RULES = (
    Rule("missing_key", "ticker IS NULL OR ticker = '' OR date IS NULL"),
    Rule("missing_close", "close IS NULL"),
    Rule(
        "bad_price",
        "least(open, high, low, close) <= 0 OR greatest(open, high, low, close) >= double('Infinity')",
    ),
    Rule("high_below_low", "high < low"),
    Rule(
        "outside_range",
        "(greatest(open, close) > high OR least(open, close) < low) AND (high < low) IS NOT TRUE",
    ),
    Rule("negative_volume", "volume < 0"),
    Rule("conflicting_close", "closes_conflict"),
)


def find_invalid_bars(raw_prices: DataFrame) -> DataFrame:
    """Return stored rows that fail a price rule, with all failed rules in ``problems``. Duplicates are kept."""
    conflicts = (
        raw_prices.filter("ticker <> '' AND date IS NOT NULL")
        .groupBy(*PRICE_KEY)
        .agg(F.expr("min(close) <> max(close) AS closes_conflict"))
        .filter("closes_conflict")
    )
    flagged = Lookup(conflicts, PRICE_KEY).attach(
        raw_prices.drop("_ingested_at"), "left"
    )
    return (
        flagged.withColumn("problems", failed_rule_names(PRICE_RULES))
        .filter("problems <> ''")
        .drop("closes_conflict")
    )


def summarize_mark_staleness(pnl: DataFrame, stale_after_days: int = 4) -> DataFrame:
    """Summarize the age of the closes used to mark each symbol's trades. Stale marks suggest halts or feed outages."""
    age_days = F.datediff("trade_date", "close_date")
    return pnl.groupBy("symbol").agg(
        F.count("*").alias("trades"),
        F.expr("count_if(trade_date IS NULL) AS undated"),
        F.expr("count_if(trade_date IS NOT NULL AND close_date IS NULL) AS unmarked"),
        F.count_if(age_days == 0).alias("same_day"),
        F.count_if(age_days.between(1, stale_after_days)).alias("recent"),
        F.count_if(age_days > stale_after_days).alias("stale"),
        F.max(age_days).alias("max_age_days"),
    )


def summarize_mark_lineage(pnl: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Summarize the trades and finite P&L that depend on each source file's closes, for impact analysis.

    If several files supply the same close in the same load, it is attributed to the file whose name sorts last.
    """
    close_usage = pnl.groupBy(
        F.col("symbol").alias("ticker"), F.col("close_date").alias("date")
    ).agg(
        F.count("*").alias("trades"),
        sum_or_zero(F.when(is_finite("pnl"), F.col("pnl"))).alias("pnl"),
    )
    closes = raw_prices.filter("close IS NOT NULL").select(
        *PRICE_KEY, "_ingested_at", "close", "_source_file"
    )
    return (
        deduplicate_by_precedence(
            closes, PRICE_KEY, ["_ingested_at", "close", "_source_file"]
        )
        .join(close_usage, list(PRICE_KEY))
        .groupBy("_source_file")
        .agg(
            F.count("*").alias("closes_used"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("trades").alias("marked_trades"),
            F.sum("pnl").alias("pnl"),
        )
    )


def reconcile_bulk(
    bulk_bars: DataFrame, closes: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile each symbol's closes in a bulk download against the stored closes, within the stored date range."""
    closes = materialize(closes)
    first_day, last_day = closes.selectExpr(
        "min(unix_date(date))", "max(unix_date(date))"
    ).first()
    bulk_closes = (
        filter_valid_prices(bulk_bars)
        .filter(F.unix_date("date").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("symbol", "date")
        .agg(F.max("close").alias("bulk_close"))
    )
    difference = F.abs(F.col("bulk_close") - F.col("close"))
    return (
        bulk_closes.join(closes, ["symbol", "date"], "full")
        .groupBy("symbol")
        .agg(
            F.count_if(difference < tolerance).alias("agreeing_days"),
            F.count_if(difference >= tolerance).alias("differing_days"),
            F.count_if(F.isnull("close")).alias("bulk_only_days"),
            F.count_if(F.isnull("bulk_close")).alias("stored_only_days"),
            F.max(difference).alias("max_difference"),
        )
        .filter("agreeing_days + differing_days + bulk_only_days > 0")
    )
