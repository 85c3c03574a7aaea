"""Executor-side text utilities: Arrow batch chunking, word splitting and rolling hashes over word windows."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from closemark.llm import ragged

# Processing a chunk takes about 20x its size in memory. A text is never split across chunks.
CHUNK_BYTES = 6 * 1024 * 1024
# Operations without a shuffle do not benefit from large chunks.
SMALL_CHUNK_BYTES = 2 * 1024 * 1024

# Odd bases of two independent polynomial hashes modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to just under two chunks, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap, and Spark's default batch size is about ten chunks.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, int(1.9 * CHUNK_BYTES))


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a batch into row slices of similar total size. Each fits within ``limit``, excluding its last row."""
    offsets = ragged.lengths_to_offsets(sizes + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)
    return (
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    )


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield a row slice per chunk, releasing unused Arrow pool memory after each so that NumPy can reuse it."""
    for row_slice in chunks(pc.binary_length(texts).fill_null(0).to_numpy(), limit):
        yield row_slice
        pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    limit: int = SMALL_CHUNK_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF. Each call gets Arrow arrays for one chunk of whole texts."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_chunks(batch.field(0), limit):
                yield func(*batch[row_slice].flatten())

    arguments = [
        column.alias(f"argument_{n}")
        for n, column in enumerate([text.cast("string"), *extra_cols])
    ]
    return F.arrow_udf(apply_in_chunks, return_type)(F.struct(*arguments))


class Words(NamedTuple):
    """Word spans for a batch of texts, delimited by space, tab, LF, VT, FF and CR. A null text has no words."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = ragged.from_binary(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> pa.BinaryArray:
        """Return all words in order as a flat binary array."""
        words_and_gaps = ragged.to_binary(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return words_and_gaps.take(np.arange(1, len(words_and_gaps), 2, dtype=np.int32))

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape ``(2, n_words)``."""
        encoded = self.spellings().dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .take(encoded.indices.to_numpy(), axis=0)
            .T
        )


def window_hashes(
    words: Words, starts: np.ndarray, ends: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit Rabin-Karp hash of each word window ``[start, end)``, and a bucket from a second such hash.

    Windows are treated as equal when both hash and bucket match. Bucket size is fixed and the bucket count scales
    with the corpus, so the collision probability per window stays near 1e-13 regardless of corpus size.
    """
    first, second = (
        _rolling_hashes(values, base, starts, ends)
        for values, base in zip(words.hashes(), _HASH_BASES)
    )
    return (
        first.view(np.int64),
        ((second >> np.uint64(32)).view(np.int64) * n_buckets) >> 32,
    )


def _rolling_hashes(
    values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each window as the difference of two polynomial prefix hashes, normalized to be position-independent."""
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base, np.uint64)), out=prefixes[1:]
    )
    hashes = prefixes[ends] - prefixes[starts]
    hashes *= np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))[starts]
    return hashes
