"""Deterministic shuffling of a corpus into shards, using a Feistel permutation of its row numbers."""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.llm.corpus import unwrap_documents
from closemark.operators.lookup import Lookup
from closemark.operators.running import with_row_number

SLOTS_PER_FILE = 100_000

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """An invertible pseudorandom permutation of ``range(size)``, computed independently for each element.

    A Feistel network permutes a domain rounded up to the next power of four. Cycle walking reapplies the network
    to out-of-range values until they are in range, which takes at most four passes on average.
    """

    size: int
    seed: int = 0

    def position_of(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, range(_FEISTEL_ROUNDS))

    def number_at(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, range(_FEISTEL_ROUNDS)[::-1])

    def _walk(self, values: np.ndarray, rounds: range) -> np.ndarray:
        values = np.array(values, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted.")
        pending_idx = np.arange(len(values))
        while len(pending_idx):
            values[pending_idx] = self._network(values[pending_idx], rounds)
            pending_idx = pending_idx[values[pending_idx] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = np.uint64(max(((self.size - 1).bit_length() + 1) // 2, 1))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        left, right = values >> half_bits, values & mask
        for round_idx in rounds:
            round_key = np.frombuffer(
                blake2b(f"{self.seed} {round_idx}".encode(), digest_size=8).digest(),
                "<u8",
            )
            left, right = right, left ^ (_splitmix64_finalize(right + round_key) & mask)
        return (right << half_bits) | left


def shard_rows(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` (zero-based, ordered by ``key``), ``shard`` and ``slot``, replacing columns of those names.

    A row's position is ``Permutation(n_rows, seed).position_of(row_number)``, and ``divmod(position, n_shards)``
    gives its slot and shard. Shard sizes therefore differ by at most one, slots are contiguous, and the row in any
    slot can be computed.

    Null keys sort first, and ties are broken by a hash of the row's values. Duplicate rows and texts each get their
    own slot. Values are never modified, regardless of length. The result does not depend on input order or
    partitioning. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, n_rows = _assign_row_numbers(df, key)
    permutation = Permutation(n_rows, seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    return unwrap_documents(
        numbered.withColumn("position", F.arrow_udf(permute, "long")("number")),
        row_number=F.col("number"),
        shard=(F.col("position") % n_shards).cast("int"),
        slot=F.expr(f"position div {n_shards}"),
    )


def write_shards(
    sharded: DataFrame, output_dir: str, slots_per_file: int = SLOTS_PER_FILE
) -> None:
    """Write the result of :func:`shard_rows` to a new directory, one Parquet file per ``shard=N/file=M`` partition.

    Files are sorted by slot, so ``divmod(slot, slots_per_file)`` gives a row's file and its index within that file.
    """
    partitioned = sharded.withColumn(
        "file", F.expr(f"slot div {slots_per_file}")
    ).repartition("shard", "file")
    partitioned.sortWithinPartitions("shard", "file", "slot").write.partitionBy(
        "shard", "file"
    ).parquet(output_dir)


def _assign_row_numbers(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return each ``row`` with its ``number``, and the total row count. Only the keys are sorted, not the texts."""
    # The source partition id is only a salt, so that heavily duplicated rows can be split across tasks.
    keys = df.select(F.col(key).alias("key")).withColumn(
        "origin", F.spark_partition_id()
    )
    ranked = with_row_number(keys, [], ["key", "origin"], "rank").groupBy("key")
    key_offsets = ranked.agg(
        (F.min("rank") - 1).alias("number"), F.count("*").alias("rows")
    )
    key_offsets = Lookup(key_offsets, ["key"], total=F.sum("rows"))
    numbered = key_offsets.attach(
        df.select(F.struct("*").alias("row"), F.col(key).alias("key"))
    )
    n_rows = key_offsets.measured.total or 0
    if n_rows > key_offsets.count:
        tied = numbered.filter("rows > 1").withColumns(
            {"tie": _value_hash(df), "origin": F.spark_partition_id()}
        )
        tied = with_row_number(tied, ["key"], ["tie", "origin"], "rank").selectExpr(
            "row", "number + rank - 1"
        )
        numbered = numbered.filter("rows = 1").select("row", "number").union(tied)
    return numbered, n_rows


def _value_hash(df: DataFrame) -> Column:
    row = F.col("row")
    unhashable = ("map<", "variant")
    values = (
        F.to_json(row[name]) if any(map(dtype.count, unhashable)) else row[name]
        for name, dtype in df.dtypes
    )
    return F.xxhash64(*(F.struct(value.isNull(), value) for value in values))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
