"""Upserts and table comparison."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.operators.lookup import Lookup
from closemark.operators.ranking import deduplicate_by_precedence


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all rows for matching keys and inserting new keys.

    Key matching is null-safe, so reapplying the same source is idempotent.
    """
    return Lookup.of_keys(source, keys).missing(target).unionByName(source)


def select_upsert_rows(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that outrank all other existing and incoming rows for their key, at most one per key.

    Ties keep the existing row, so redelivering a row has no effect.
    """
    candidates = existing.withColumn("_stored", F.lit(True)).unionByName(
        incoming.withColumn("_stored", F.lit(False))
    )
    return (
        deduplicate_by_precedence(candidates, keys, [*precedence, "_stored"])
        .filter("NOT _stored")
        .drop("_stored")
    )


class RowComparison(NamedTuple):
    rows_before: int
    rows_after: int
    rows_changed: int


def compare_rows(before: DataFrame, after: DataFrame) -> RowComparison:
    """Count the rows on each side and the rows added or removed, including duplicates and treating nulls as equal.

    Identical tables are detected by an order-independent checksum, without shuffling the rows. A row-level
    comparison runs only when the counts or checksums differ.
    """
    columns = before.columns
    signed = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns)).cast(
        "decimal(20, 0)"
    )
    rows_before, rows_after, checksum_diff = signed.agg(
        F.expr("count_if(_sign < 0)"),
        F.expr("count_if(_sign > 0)"),
        F.sum(row_hash * F.col("_sign")),
    ).first()
    if rows_before == rows_after and not checksum_diff:
        return RowComparison(rows_before, rows_after, 0)
    count_diffs = signed.groupBy(*columns).agg(F.abs(F.sum("_sign")).alias("_surplus"))
    return RowComparison(
        rows_before, rows_after, count_diffs.agg(F.sum("_surplus")).first()[0]
    )
