"""Deterministic sampling that depends only on a seed and row values, not on row order or partitioning.

Exact duplicates are indistinguishable by value, so they are counted first and then sampled by copy number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closemark.functions.numbers import seeded_hash, seeded_integer, seeded_uniform
from closemark.operators.ranking import top_n_per_group
from closemark.operators.running import with_row_number
from closemark.session import SHUFFLE_PARTITIONS

_COPIES_PER_TASK = 100_000


def with_random_row_number(df: DataFrame, seed: int, row_number_col: str) -> DataFrame:
    """All rows, numbered from 1 in a random order. The first n are a uniform draw without replacement."""
    copies_df = _with_copy_numbers(df)
    sort_key = seeded_hash(seed, "shuffle", *_row_hash_inputs(df.columns), "_copy")
    order = ["_ticket", *df.columns, "_copy"]
    return with_row_number(
        copies_df.withColumn("_ticket", sort_key), [], order, row_number_col
    ).drop("_ticket", "_copy")


def sample_with_replacement(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly with replacement. Empty input returns no rows."""
    row_count = df.count()
    if row_count == 0:
        return df
    draws_df = df.sparkSession.range(sample_size).select(
        seeded_integer(1, row_count, seed, "draw", "id").alias("_number")
    )
    return (
        with_random_row_number(df, seed, "_number")
        .join(draws_df, "_number")
        .select(*df.columns)
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int, row_number_col: str
) -> DataFrame:
    """Up to ``count`` rows of each group, uniformly and without replacement, numbered from 1.

    Each row waits an exponential time and the earliest win. Of n copies, the first arrives after a wait
    with rate n, the next after a further one with rate n - 1, and so on; so only ``count`` are generated.
    """
    copies_df = _count_copies(df).withColumn(
        "_copy", F.expr(f"explode(sequence(1L, least(_copies, {sample_size})))")
    )
    uniform = seeded_uniform(seed, "wait", *_row_hash_inputs(df.columns), "_copy")
    interarrival = -F.log(uniform) / F.expr("_copies - _copy + 1")
    arrivals_df = copies_df.withColumn(
        "_arrival",
        F.sum(interarrival).over(Window.partitionBy(*df.columns).orderBy("_copy")),
    )
    sampled_df = top_n_per_group(
        arrivals_df, keys, ["_arrival", *df.columns], sample_size, row_number_col
    )
    return sampled_df.select(*df.columns, row_number_col)


def _row_hash_inputs(columns: Sequence[str]) -> list[Column | str]:
    """Return the inputs for a full-row hash. Null indicators are included because the hash skips nulls."""
    return [*columns, *map(F.isnull, columns)]


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Number each row's duplicates in ``_copy``. Heavily duplicated rows are exploded across multiple tasks."""
    chunks_df = _count_copies(df).withColumn(
        "_first", F.expr(f"explode(sequence(1L, _copies, {_COPIES_PER_TASK}L))")
    )
    copy_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_TASK - 1}, _copies)))"
    )
    overflow_df = chunks_df.filter("_first > 1").repartition(
        SHUFFLE_PARTITIONS.of(df.sparkSession), *chunks_df.columns
    )
    return (
        chunks_df.filter("_first = 1")
        .union(overflow_df)
        .select(*df.columns, copy_numbers.alias("_copy"))
    )
