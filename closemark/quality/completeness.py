"""Completeness rules for position analytics, which require a quantity, price and timestamp on every trade.

The rules run after version selection: if the latest version fails, there is no fallback to an older one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.layers.gold import signed_qty
from closemark.layers.tables import TRADE_FIELDS
from closemark.operators.rules import Rule, failed_rule_names
from closemark.sources.tables import Field, TableSpec

COMPLETENESS_RULES = (
    Rule("missing_qty", "qty IS NULL"),
    Rule("missing_price", "price IS NULL"),
    Rule("non_finite_price", "abs(price) >= double('Infinity')"),
    Rule("missing_trade_ts", "trade_ts IS NULL"),
)

INCOMPLETE_TRADES = TableSpec(
    "silver",
    "trades_held_back",
    "Clean trades that position analytics cannot use until they are corrected.",
    (
        *TRADE_FIELDS,
        Field("hold_reason", "string", "All that is missing, separated by semicolons."),
    ),
)

_TRADE_COLUMNS = [field.name for field in TRADE_FIELDS]


def complete_trades(clean_trades: DataFrame) -> DataFrame:
    """Return clean trades that pass the completeness rules, with signed quantity and notional value."""
    valid_trades = clean_trades.filter(failed_rule_names(COMPLETENESS_RULES) == "")
    return valid_trades.select(
        *_TRADE_COLUMNS,
        signed_qty().alias("signed_qty"),
        F.expr("qty * price AS notional")
    )


def find_incomplete_trades(clean_trades: DataFrame) -> DataFrame:
    """Return clean trades that fail a completeness rule, with the failed rules in ``hold_reason``."""
    reasons = failed_rule_names(COMPLETENESS_RULES).alias("hold_reason")
    return clean_trades.select(*_TRADE_COLUMNS, reasons).filter("hold_reason <> ''")
