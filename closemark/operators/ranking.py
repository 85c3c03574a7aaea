"""Top-N selection and deduplication per group.

Spark applies a ``row_number`` limit both before and after the shuffle, so each input partition
shuffles only its own top rows per key. A heavily skewed key therefore costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by the ``precedence`` columns descending. Null keys are treated as equal.

    Nulls sort last. The remaining columns break ties, so the result does not depend on input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *precedence)]
    order_by = [F.desc(name) for name in (*precedence, *tiebreak_cols)]
    return (
        top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
        if order_by
        else df.distinct()
    )
