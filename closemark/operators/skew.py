"""Data skew detection: find hot keys that have too many rows for a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.session import HOT_KEY_MIN_ROWS, SHUFFLE_PARTITIONS

# Sampling this many rows from the smallest possible hot key estimates its size to within about 3%.
_SAMPLES_PER_HOT_KEY = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys, identified by hash. A hash collision only causes a small key to be split as well."""

    keys: Sequence[str]
    hashes: Sequence[int]
    pieces: int

    @property
    def matches(self) -> Column:
        return F.xxhash64(*self.keys).isin(*self.hashes)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys in ``df`` with more rows than the average shuffle partition, or None if there are none.

    The number of hot keys is bounded by the partition count. Splitting each into ``pieces`` parts reduces even
    the largest to half the average partition size. Sizes are estimated from a sample, which only affects how
    a key's rows are distributed across tasks, never which rows are used.
    """
    spark = df.sparkSession
    num_partitions = SHUFFLE_PARTITIONS.of(spark)
    min_rows = HOT_KEY_MIN_ROWS.of(spark)
    scale_factor = max(min_rows // _SAMPLES_PER_HOT_KEY, 1)
    grouped_sample = df.sample(1 / scale_factor, seed=0).groupBy(
        F.xxhash64(*keys).alias("key_hash")
    )
    key_sizes_df = grouped_sample.agg((F.count("*") * scale_factor).alias("size"))
    # Small keys are grouped under a null hash, and the rollup adds the grand total, which sorts first.
    candidates_df = key_sizes_df.withColumn(
        "key_hash", F.when(F.col("size") > min_rows, F.col("key_hash"))
    )
    top_rows = (
        candidates_df.rollup("key_hash")
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"))
        .take(num_partitions + 2)
    )
    avg_partition_size = top_rows[0].size / num_partitions if top_rows else 0
    hot_keys = [
        row
        for row in top_rows
        if row.key_hash is not None and row.size > avg_partition_size
    ]
    if not hot_keys:
        return None
    return HotKeys(
        keys,
        [row.key_hash for row in hot_keys],
        math.ceil(2 * hot_keys[0].size / avg_partition_size),
    )
