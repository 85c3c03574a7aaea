"""Quarantine triage: failure causes, rejected corrections, repair proposals and review samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.dates import utc_date
from closemark.functions.numbers import sum_or_zero
from closemark.functions.text import strip_white_space
from closemark.layers.bronze import TICKET_COLUMNS
from closemark.layers.silver import (
    TRADE_RULES,
    UNKNOWN_SYMBOL,
    validate_trades,
    get_latest_valid_versions,
)
from closemark.operators.lookup import Lookup
from closemark.operators.rules import SEPARATOR, Rule
from closemark.operators.sampling import sample_per_group
from closemark.scratch import materialize


def compute_rule_failure_rates(
    checked_trades: DataFrame, rules: Sequence[Rule] = TRADE_RULES
) -> DataFrame:
    """Compute failure rates per load date and rule. ``sole_failures`` counts rows that fail only that rule."""
    reason_counts = checked_trades.groupBy(
        utc_date("_ingested_at").alias("load_date"), "rejection_reason"
    ).count()
    per_rule = reason_counts.withColumn(
        "rule_name", F.explode(F.lit([rule.name for rule in rules]))
    )
    reason = F.col("rejection_reason")
    rule = F.col("rule_name")
    row_count = F.col("count")
    return (
        per_rule.groupBy("load_date", "rule_name")
        .agg(
            F.sum(row_count).alias("rows_checked"),
            sum_or_zero(
                F.when(F.array_contains(F.split(reason, SEPARATOR), rule), row_count)
            ).alias("failures"),
            sum_or_zero(F.when(reason == rule, row_count)).alias("sole_failures"),
        )
        .withColumn("failure_rate", F.expr("failures / rows_checked"))
    )


def find_unknown_symbols(raw_trades: DataFrame, known_symbols: Lookup) -> DataFrame:
    """Find traded symbols with no prices, suggesting the trimmed, uppercased form if it is a known symbol."""
    unknown_symbols = (
        known_symbols.missing(raw_trades.select("symbol", "trade_id", "_ingested_at"))
        .groupBy(F.col("symbol").alias("as_written"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count(DISTINCT nullif(trade_id, '')) AS trade_ids"),
            F.min("_ingested_at").alias("first_seen"),
            F.max("_ingested_at").alias("last_seen"),
        )
    )
    normalized = known_symbols.attach(
        unknown_symbols.withColumn("symbol", F.upper(F.trim("as_written"))), "left"
    )
    return normalized.selectExpr(
        "as_written AS symbol",
        "row_count",
        "trade_ids",
        "first_seen",
        "last_seen",
        "if(symbol_known, symbol, NULL) AS suggested_symbol",
    )


def find_rejected_corrections(
    clean_trades: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Find trades whose current version is outdated because every higher version was quarantined."""
    rejected_versions = materialize(
        quarantine.filter("trade_id <> '' AND version IS NOT NULL")
        .groupBy("trade_id", "version")
        .agg(
            F.count("*").alias("copies"),
            F.expr(
                "max(struct(_bronze_ingested_at, rejection_reason)).rejection_reason AS rejection_reason"
            ),
        )
    )
    latest_rejected = rejected_versions.groupBy("trade_id").agg(
        F.max("version").alias("rejected_version")
    )
    current = clean_trades.selectExpr(
        "trade_id", "book", "symbol", "version AS live_version"
    )
    outdated = Lookup(
        current.join(latest_rejected, "trade_id").filter(
            "rejected_version > live_version"
        ),
        ["trade_id"],
    )
    return (
        outdated.attach(rejected_versions)
        .filter("version > live_version")
        .groupBy(*current.columns)
        .agg(
            F.sum("copies").alias("rejected_rows"),
            F.max("version").alias("rejected_version"),
            F.max_by("rejection_reason", "version").alias("rejection_reason"),
        )
    )


def propose_repairs(
    quarantine: DataFrame, clean_trades: DataFrame, known_symbols: Lookup
) -> DataFrame:
    """Return, per trade, the quarantined row that would become its current version after format normalization.

    Only changes that preserve meaning are made, so commas and currency signs are left as is. Versions at or below
    the current one are excluded: resubmitting them would be a no-op or would overwrite a valid ticket.
    """
    normalized = quarantine.withColumnRenamed(
        "rejection_reason", "was_rejected_for"
    ).withColumns(
        {
            "symbol": F.when(
                F.col("was_rejected_for").contains(UNKNOWN_SYMBOL.name),
                F.upper(strip_white_space("symbol")),
            ).otherwise(F.col("symbol")),
            "side": F.upper(strip_white_space("side")),
            "qty": F.regexp_replace("qty", r"^(\d+)\.0+\z", "$1"),
        }
    )
    latest = get_latest_valid_versions(
        validate_trades(
            normalized.withColumnRenamed("_bronze_ingested_at", "_ingested_at"),
            known_symbols,
        )
    )
    candidates = latest.join(
        clean_trades.selectExpr("trade_id", "version AS live_version"),
        "trade_id",
        "left",
    )
    return candidates.filter("live_version IS NULL OR version > live_version").select(
        *TICKET_COLUMNS, "was_rejected_for"
    )


def review_sample(
    quarantine: DataFrame, per_reason: int = 20, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample per combination of rejection reasons, with each group's row count."""
    rejected = materialize(quarantine.select("rejection_reason", *TICKET_COLUMNS))
    counts = rejected.groupBy("rejection_reason").agg(F.count("*").alias("reason_rows"))
    sampled = sample_per_group(
        rejected, ["rejection_reason"], per_reason, seed, "draw_no"
    )
    return sampled.join(counts, "rejection_reason").select(
        "rejection_reason", "draw_no", "reason_rows", *TICKET_COLUMNS
    )
