"""Deterministic fault injection for trade tables, used to test data cleaning at scale."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.functions.numbers import seeded_integer, seeded_uniform
from closemark.functions.text import is_non_empty
from closemark.layers.bronze import TICKET_COLUMNS
from closemark.layers.reports import PLACEHOLDER_SYMBOL
from closemark.operators.sampling import sample_with_replacement, with_random_row_number

DEFAULT_SEED = 42


class ChoiceFault(NamedTuple):
    """A fault that replaces a field with a random choice from ``values`` in a fraction of rows."""

    share: float
    values: Sequence[str | None]

    def value(self, seed: int, salt: str, key_column: str) -> Column:
        index = seeded_integer(0, len(self.values) - 1, seed, salt, key_column)
        return F.get(F.array(*map(F.lit, self.values)), index.cast("int"))


class AmountRangeFault(NamedTuple):
    """A fault that replaces a field with a random two-decimal amount in a fraction of rows."""

    share: float
    low: int
    high: int

    def value(self, seed: int, salt: str, key_column: str) -> Column:
        return _random_amount(self.low, self.high, seed, salt, key_column)


FaultMix = Mapping[str, Sequence[ChoiceFault | AmountRangeFault]]

# Default fault mix: the corruption rates and replacement values for each field.
FAULTS: FaultMix = {
    "trade_id": (ChoiceFault(0.10, [None]), ChoiceFault(0.045, [""])),
    "version": (ChoiceFault(0.05, [None]),),
    "symbol": (ChoiceFault(0.05, [PLACEHOLDER_SYMBOL]),),
    "side": (ChoiceFault(0.25, [None]), ChoiceFault(0.25, ["garbage"])),
    "qty": (
        ChoiceFault(0.05, ["abc", "ten", " "]),
        ChoiceFault(0.05, ["0", "-50", "-1"]),
    ),
    "price": (ChoiceFault(0.05, ["$50", "n/a", "--"]), AmountRangeFault(0.05, -100, 0)),
    "trade_ts": (ChoiceFault(0.05, ["not-a-date", "2026-13-40", ""]),),
}

# Second versions and duplicates per input row, third versions per second version, and value ranges for corrections.
SECOND_VERSION_RATE = Fraction(15, 180)
DUPLICATE_RATE = Fraction(20, 180)
THIRD_VERSION_RATE = Fraction(1, 5)
CORRECTED_QTY_RANGE = (1, 5000)
CORRECTED_PRICE_RANGE = (50, 500)


def inject_faults(
    tickets: DataFrame, seed: int = DEFAULT_SEED, faults: FaultMix = FAULTS
) -> DataFrame:
    """Corrupt each field independently. Expects unique trade IDs, which are preserved in ``source_trade_id``."""

    def corrupt_field(field: str) -> Column:
        random_value = seeded_uniform(seed, field, "source_trade_id")
        value, cumulative_share = F.col(field), 0.0
        for fault in faults.get(field, ()):
            is_selected = (random_value >= cumulative_share) & (
                random_value < cumulative_share + fault.share
            )
            value = F.when(
                is_selected, fault.value(seed, f"{field} value", "source_trade_id")
            ).otherwise(value)
            cumulative_share += fault.share
        return value.alias(field)

    with_source_id = tickets.withColumn("source_trade_id", F.col("trade_id"))
    return with_source_id.select("source_trade_id", *map(corrupt_field, TICKET_COLUMNS))


def inject_corrections(tickets: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Append a version 2 for a random sample of version 1 tickets, and a version 3 for a subset of those."""
    tickets = tickets.select(*TICKET_COLUMNS)
    is_eligible = is_non_empty("trade_id") & (F.col("version") == 1)
    total_count, eligible_count = tickets.agg(
        F.count("*"), F.count_if(is_eligible)
    ).first()
    v2_count = min(int(total_count * SECOND_VERSION_RATE), eligible_count)
    v3_count = int(v2_count * THIRD_VERSION_RATE)

    sampled = with_random_row_number(tickets.filter(is_eligible), seed, "draw").filter(
        F.col("draw") <= v2_count
    )
    versions = sampled.withColumn(
        "version", F.expr(f"explode(sequence(2, if(draw <= {v3_count}, 3, 2)))")
    )
    corrections = versions.withColumns(
        {
            "qty": seeded_integer(
                *CORRECTED_QTY_RANGE, seed, "qty", "draw", "version"
            ).cast("string"),
            "price": _random_amount(
                *CORRECTED_PRICE_RANGE, seed, "price", "draw", "version"
            ),
        }
    )
    return _append_injected_rows(tickets, corrections)


def inject_duplicates(tickets: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add exact copies of rows that have an id, drawn with replacement."""
    tickets = tickets.select(*TICKET_COLUMNS)
    duplicates = sample_with_replacement(
        tickets.filter(is_non_empty("trade_id")),
        int(tickets.count() * DUPLICATE_RATE),
        seed,
    )
    return _append_injected_rows(tickets, duplicates)


def _random_amount(
    low: int, high: int, seed: int, salt: str, *key_columns: str
) -> Column:
    cents = seeded_integer(low * 100, high * 100, seed, salt, *key_columns)
    return (cents / 100).cast("decimal(18, 2)").cast("string")


def _append_injected_rows(tickets: DataFrame, injected_rows: DataFrame) -> DataFrame:
    return tickets.selectExpr("*", "false AS injected").union(
        injected_rows.selectExpr(*TICKET_COLUMNS, "true")
    )
