"""As-of join on a date column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.structs import evaluate_fields_once
from closemark.operators.lookup import Lookup
from closemark.operators.ranking import deduplicate_by_precedence
from closemark.session import BROADCAST_LIMIT_BYTES

_BYTES_PER_VALUE = 8
_BYTES_PER_HISTORY = 512


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    precedence: Sequence[str] = (),
    value_cols: Sequence[str] | None = None,
    left_is_stored: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key, dated on or before it.

    Each left row is returned once, with ``right_on`` and the right side's ``value_cols`` (by default, all its other
    columns). These are null if nothing matches or the left key or date is null. Right rows with the same key and date
    are deduplicated by highest ``precedence``. Apart from ``by``, the two sides must not share column names.

    The right side is aggregated into one sorted history per key, with at most one entry per day regardless of
    skew. Each left row is joined to that single row and binary searches it. The left side is therefore scanned
    once, and is not shuffled as long as the histories are small enough to broadcast.

    If they are too large and ``left_is_stored`` is set, meaning the left side is cheap to rescan, the histories of
    its most frequent keys are still broadcast. Only rows with the remaining keys are shuffled.
    """
    fields = [
        right_on,
        *(right.drop(*by, right_on).columns if value_cols is None else value_cols),
    ]
    deduplicated = deduplicate_by_precedence(
        right.dropna(subset=[*by, right_on]), [*by, right_on], precedence
    )
    grouped = deduplicated.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_days")
    )
    # An array per field takes less than half the space of an array of structs.
    arrays = grouped.select(*by, *(F.col("_days")[name].alias(name) for name in fields))
    histories = Lookup(arrays, by, longest=F.max(F.size(right_on)))
    max_length = histories.measured.longest or 0

    def join_latest_match(lookup: Lookup, df: DataFrame) -> DataFrame:
        indexed = _binary_search(
            lookup.attach(df, "left"), right_on, left_on, max_length
        )
        matched_values = F.struct(*(F.get(name, "_at").alias(name) for name in fields))
        return indexed.select(*left.columns, evaluate_fields_once(matched_values))

    history_bytes = _BYTES_PER_HISTORY + _BYTES_PER_VALUE * len(fields) * max_length
    max_broadcast_keys = BROADCAST_LIMIT_BYTES.of(left.sparkSession) // history_bytes
    if histories.rows_are_broadcast or not left_is_stored or max_broadcast_keys < 1:
        return join_latest_match(histories, left)
    hot_keys = Lookup(
        left.groupBy(*by)
        .agg(F.count("*").alias("_uses"))
        .orderBy(F.desc("_uses"))
        .limit(max_broadcast_keys),
        by,
    )
    broadcast_joined = join_latest_match(
        Lookup(hot_keys.matching(histories.rows), by), hot_keys.matching(left)
    )
    return broadcast_joined.union(join_latest_match(histories, hot_keys.missing(left)))


def _binary_search(
    df: DataFrame, sorted_col: str, target_col: str, max_length: int
) -> DataFrame:
    """Add ``_at``, the index of the last element of ``sorted_col`` that does not exceed ``target_col``, or -1.

    Each iteration is a separate projection. This keeps the search in generated code, which reads the array
    in place; a higher-order function would copy it for every row.
    """
    df = df.withColumn("_at", F.lit(-1))
    for step in (2**power for power in reversed(range(max_length.bit_length()))):
        df = df.withColumn(
            "_at",
            F.expr(
                f"_at + if(get(`{sorted_col}`, _at + {step}) <= `{target_col}`, {step}, 0)"
            ),
        )
    return df
