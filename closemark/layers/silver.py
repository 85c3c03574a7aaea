"""Silver: usable prices, and trades split into clean and quarantined rows.

Validation runs before deduplication, so an invalid correction does not supersede an older valid version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.dates import utc_date
from closemark.functions.parsing import (
    parse_decimal,
    parse_timestamp,
    parse_whole_number,
)
from closemark.functions.structs import evaluate_fields_once
from closemark.functions.text import is_non_empty
from closemark.layers.bronze import LOAD_PRECEDENCE, TICKET_COLUMNS, NoTickersError
from closemark.operators.lookup import Lookup
from closemark.operators.ranking import deduplicate_by_precedence
from closemark.operators.rules import Rule, failed_rule_names

# Data quality rules for trades, in the order in which rejection reasons are listed. A null quantity, price or
# timestamp passes every rule, and the book is never validated.
UNKNOWN_SYMBOL = Rule("unknown_symbol", "symbol_known IS NULL")
TRADE_RULES = (
    Rule("null_or_empty_trade_id", "trade_id IS NULL OR trade_id = ''"),
    Rule("null_version", "version IS NULL"),
    Rule("non_numeric_qty", "qty IS NOT NULL AND qty_cast IS NULL"),
    Rule("non_numeric_price", "price IS NOT NULL AND price_cast IS NULL"),
    Rule("non_parseable_trade_ts", "trade_ts IS NOT NULL AND ts_cast IS NULL"),
    Rule("non_positive_qty", "qty_cast <= 0"),
    Rule("non_positive_price", "price_cast <= 0"),
    Rule("invalid_side", "side IS NULL OR side NOT IN ('BUY', 'SELL')"),
    UNKNOWN_SYMBOL,
)

VERSION_PRECEDENCE = ("version", *LOAD_PRECEDENCE)


def usable_prices(raw_prices: DataFrame) -> DataFrame:
    """Return the rows with a non-null ticker, date and close, without validating values or deduplicating."""
    complete_prices = raw_prices.filter(
        "ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL"
    )
    return complete_prices.selectExpr(
        "ticker AS symbol",
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "_ingested_at AS _bronze_ingested_at",
    )


def get_first_price_dates(raw_prices: DataFrame) -> DataFrame:
    """Return each non-empty ticker as ``symbol`` with its ``first_date``, even if it has no date or close."""
    by_symbol = raw_prices.filter(is_non_empty("ticker")).groupBy(
        F.col("ticker").alias("symbol")
    )
    return by_symbol.agg(F.min("date").alias("first_date"))


def known_symbols(raw_prices: DataFrame) -> Lookup:
    """Return a lookup of the symbols that a trade may reference. Raise ``NoTickersError`` if there are none."""
    return build_known_symbols_lookup(
        get_first_price_dates(raw_prices).select("symbol")
    )


def build_known_symbols_lookup(symbols: DataFrame) -> Lookup:
    symbol_lookup = Lookup(symbols.withColumn("symbol_known", F.lit(True)), ["symbol"])
    if symbol_lookup.count == 0:
        raise NoTickersError("The bronze price table")
    return symbol_lookup


def with_parsed_values(tickets: DataFrame) -> DataFrame:
    """Add ``qty_cast``, ``price_cast`` and ``ts_cast``, which are null where the raw string does not parse."""
    parsed = F.struct(
        parse_whole_number(F.col("qty")).alias("qty_cast"),
        parse_decimal(F.col("price")).alias("price_cast"),
        parse_timestamp(F.col("trade_ts")).alias("ts_cast"),
    )
    return tickets.select("*", evaluate_fields_once(parsed))


def validate_trades(
    raw_trades: DataFrame, symbol_lookup: Lookup, rules: Sequence[Rule] = TRADE_RULES
) -> DataFrame:
    """Return every raw row with its parsed values and its ``rejection_reason``, which is ``''`` if it is valid.

    Custom rules may reference the raw columns, the parsed columns and ``symbol_known``.
    """
    parsed_trades = with_parsed_values(
        symbol_lookup.part("true", "symbol_known").attach(raw_trades, "left")
    )
    return parsed_trades.withColumn("rejection_reason", failed_rule_names(rules)).drop(
        "symbol_known"
    )


def get_quarantined_trades(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and reasons, including duplicates and superseded versions."""
    return validated.filter("rejection_reason <> ''").selectExpr(
        *TICKET_COLUMNS, "_ingested_at AS _bronze_ingested_at", "rejection_reason"
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter("rejection_reason = ''").drop("rejection_reason")


def get_latest_valid_versions(validated: DataFrame) -> DataFrame:
    """Deduplicate valid rows per trade by highest version, then latest load, keeping the raw columns."""
    return deduplicate_by_precedence(
        filter_valid_rows(validated), ["trade_id"], VERSION_PRECEDENCE
    )


def to_clean_trade_schema(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Project validated rows to the clean trade schema, followed by ``extra_columns``."""
    return validated.withColumn("trade_date", utc_date("ts_cast")).selectExpr(
        "trade_id",
        "version",
        "symbol",
        "side",
        "qty_cast AS qty",
        "price_cast AS price",
        "ts_cast AS trade_ts",
        "trade_date",
        "book",
        "_ingested_at AS _bronze_ingested_at",
        *extra_columns,
    )


def clean_trades(validated: DataFrame) -> DataFrame:
    """Return one typed row per trade that has a valid version."""
    return to_clean_trade_schema(get_latest_valid_versions(validated))
