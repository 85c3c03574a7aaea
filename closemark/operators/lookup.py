"""Joins between a large, possibly skewed fact table and a lookup table of unknown size."""

from collections.abc import Iterator, Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.operators.bitmaps import bloom_mask
from closemark.operators.skew import find_hot_keys
from closemark.scratch import materialize, materialize_with_metrics
from closemark.session import BROADCAST_LIMIT_BYTES, SHUFFLE_PARTITIONS

_BYTES_PER_FIELD = 16
_BYTES_PER_ELEMENT = 8
_BYTES_PER_HASH_ENTRY = 64
_STREAM_SALTS = 32
# The Bloom filter's false positive rate is under 1% at 4 keys per word, and over 50% beyond 32.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32
_SKEW_JOIN_CONFIG_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


class Lookup:
    """A lookup table of scalars or scalar arrays that is materialized and sized once, then reused in joins.

    A lookup within the broadcast limit is broadcast, so the fact table is never shuffled. A larger one uses a
    sort-merge join over two plain shuffles, the only plan shape in which adaptive query execution (AQE) splits
    hot keys. If AQE skew handling is disabled, hot keys are detected first and salted. A stream's keys cannot be
    counted in advance, so all of them are salted. All joins are null-safe.

    For semi and anti joins with too many keys to broadcast, a Bloom filter is broadcast instead, and only
    the rows that pass it are shuffled for the exact join.

    ``metrics`` are additional aggregates over the rows, computed in the same pass and stored in ``measured``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        size_metrics = {
            "_rows": F.count("*"),
            "_bytes": _estimate_total_bytes(rows, rows.columns),
            "_keys": _estimate_total_bytes(rows, keys),
        }
        self.rows, self.measured = materialize_with_metrics(
            rows, **size_metrics, **metrics
        )
        self.count, self._row_bytes, key_bytes = self.measured[: len(size_metrics)]
        # The broadcast hash table stores each key twice: once as the key and once as the row.
        self._key_bytes = 2 * key_bytes + _BYTES_PER_HASH_ENTRY * self.count

    @classmethod
    def of_keys(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup from the distinct keys of ``rows``."""
        return cls(rows.select(*keys).distinct(), keys)

    def part(self, condition: Column | str, *columns: str) -> "Lookup":
        """Return a filtered lookup with only the keys and ``columns``. It reuses the full lookup's metrics."""
        subset = copy(self)
        subset.rows = self.rows.filter(condition).select(*self.keys, *columns)
        return subset

    @property
    def keys_are_broadcast(self) -> bool:
        """Whether :meth:`matching` and :meth:`missing` use a broadcast join, avoiding a fact table shuffle."""
        return self._key_bytes <= BROADCAST_LIMIT_BYTES.of(self.rows.sparkSession)

    @property
    def rows_are_broadcast(self) -> bool:
        """Whether :meth:`attach` uses a broadcast join, avoiding a fact table shuffle."""
        return self._row_bytes <= BROADCAST_LIMIT_BYTES.of(self.rows.sparkSession)

    def attach(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join ``facts`` to the lookup, with ``facts`` on the left."""
        return _join(facts, self.rows, self._row_bytes, self.keys, how)

    def matching(self, facts: DataFrame) -> DataFrame:
        """Return the rows of ``facts`` whose key is in the lookup (semi join)."""
        return self._join_keys(
            self._screened(facts, True) if self._screens(facts) else facts, "left_semi"
        )

    def missing(self, facts: DataFrame) -> DataFrame:
        """Return the unmatched rows of ``facts`` (anti join). Unless the keys are broadcast, ``facts`` may be scanned twice."""
        if not self._screens(facts):
            return self._join_keys(facts, "left_anti")
        return self._screened(facts, False).union(
            self._join_keys(self._screened(facts, True), "left_anti")
        )

    def _join_keys(self, facts: DataFrame, how: str) -> DataFrame:
        return _join(
            facts, self.rows.select(*self.keys), self._key_bytes, self.keys, how
        )

    def _screens(self, facts: DataFrame) -> bool:
        if (
            self.keys_are_broadcast
            or facts.isStreaming
            or self.count > self._filter_words * _MAX_KEYS_PER_WORD
        ):
            return False
        # Keys with different types or with a collation can compare equal but hash differently.
        lookup_types, fact_types = (
            [dtype for _, dtype in df.select(*self.keys).dtypes]
            for df in (self.rows, facts)
        )
        return lookup_types == fact_types and not any(
            "collate" in dtype for dtype in lookup_types
        )

    def _screened(self, facts: DataFrame, keep_hits: bool) -> DataFrame:
        bits = bloom_mask("_key_hash", self._filter_words)
        hashed = facts.withColumn("_key_hash", F.xxhash64(*self.keys)).select(
            "*", bits.block
        )
        joined = hashed.join(F.broadcast(self._filter), "_block", "left")
        return joined.filter(bits.are_set if keep_hits else ~bits.are_set).drop(
            "_key_hash", "_block", "_words"
        )

    @cached_property
    def _filter_words(self) -> int:
        max_broadcast_words = (
            BROADCAST_LIMIT_BYTES.of(self.rows.sparkSession) // _BYTES_PER_ELEMENT
        )
        return min(self.count // _KEYS_PER_WORD + 1, max_broadcast_words)

    @cached_property
    def _filter(self) -> DataFrame:
        hashes = self.rows.select(F.xxhash64(*self.keys).alias("_key_hash"))
        return materialize(bloom_mask("_key_hash", self._filter_words).bitmap(hashes))


def _estimate_total_bytes(rows: DataFrame, columns: Sequence[str]) -> Column:
    size_exprs = [
        expr
        for name, dtype in rows.dtypes
        if name in columns
        for expr in _byte_size_exprs(f"`{name}`", dtype)
    ]
    return F.expr(
        f"coalesce(sum({' + '.join(f'coalesce({expr}, 0)' for expr in size_exprs)}), 0)"
    )


def _byte_size_exprs(column: str, dtype: str) -> Iterator[str]:
    yield f"{_BYTES_PER_FIELD}L"
    if dtype in ("string", "binary"):
        yield f"octet_length({column})"
    if dtype.startswith("array"):
        yield f"{_BYTES_PER_ELEMENT}L * array_size({column})"
    if dtype in ("array<string>", "array<binary>"):
        yield f"aggregate({column}, 0L, (total, text) -> total + coalesce(octet_length(text), 0))"


def _join(
    facts: DataFrame,
    lookup_df: DataFrame,
    lookup_bytes: int,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    spark = facts.sparkSession
    if lookup_bytes <= BROADCAST_LIMIT_BYTES.of(spark):
        return null_safe_join(facts, F.broadcast(lookup_df), keys, how)
    if facts.isStreaming:
        return _salted_join(
            facts,
            lookup_df,
            keys,
            how,
            F.lit(True),
            min(SHUFFLE_PARTITIONS.of(spark), _STREAM_SALTS),
        )

    skew_join_enabled = all(
        spark.conf.get(config_key).lower() == "true"
        for config_key in _SKEW_JOIN_CONFIG_KEYS
    )
    hot_keys = None if skew_join_enabled else find_hot_keys(facts, keys)
    if hot_keys is None:
        return null_safe_join(facts, lookup_df.hint("merge"), keys, how)
    return _salted_join(facts, lookup_df, keys, how, hot_keys.matches, hot_keys.pieces)


def _salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column,
    num_salts: int,
) -> DataFrame:
    # Hashing the partition id spreads duplicate rows too and, unlike rand(), is stable across task retries.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *facts.columns), F.lit(num_salts)
    ).cast("int")
    salted = facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return null_safe_join(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
