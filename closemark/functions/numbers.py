"""Numeric column expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_BITS = 52


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic 64-bit hash of ``key_cols``, independent of row order and partitioning.

    Different salts produce independent values.
    """
    return F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), *key_cols)


def seeded_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform sample from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 64 - _UNIFORM_BITS)
    return (bits + 0.5) / float(2**_UNIFORM_BITS)


def seeded_integer(
    low: int, high: int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a deterministic pseudorandom integer between ``low`` and ``high``, inclusive."""
    return F.pmod(seeded_hash(seed, salt, *key_cols), F.lit(high - low + 1)) + low
