"""Tokenize documents and pack them into training sequences with minimal padding."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.llm import ragged
from closemark.llm.bin_completion import pack_sizes
from closemark.llm.corpus import wrap_documents, estimate_partition_count
from closemark.llm.texts import iter_text_chunks
from closemark.llm.tokenizing import TOKENIZING_CHUNK_BYTES, Tokenizer, encode_texts

SEQUENCE_TOKENS = 2_048
STEPS_PER_PIECE = 20

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    steps_per_piece: int = STEPS_PER_PIECE,
    pool_bytes: int = TOKENIZING_CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than ``capacity``.
    The output has one row per piece, with ``doc_id``, ``piece`` (zero-based), ``start`` in its document, ``length``,
    ``sequence_id``, ``offset`` in its sequence, and ``ids`` as little-endian 32-bit integers. A sequence's rows are
    contiguous and ordered, so a data loader only has to concatenate them.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which is the only shuffle. Each pool is
    packed by best fit, then improved by bin completion with a search budget of ``steps_per_piece``.

    A null or empty text yields only ``end_id``, and a null id stays null. Duplicate rows are packed separately.
    Pieces of equal length are placed in id order, so with unique ids the result does not depend on input order.
    Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token.")

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_sequence_id = key[0].as_py() << 32
        for pool in _coalesce_batches(batches, 2 * pool_bytes):
            encoded = (
                encode_texts(pool["text"][rows], tokenizer)
                for rows in iter_text_chunks(pool["text"])
            )
            ids, offsets = ragged.from_lists(pa.concat_arrays(list(encoded)))
            ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
            doc, piece, start, length = _split_into_pieces(
                np.diff(offsets) + 1, capacity
            )
            order, sequence, offset = _place(length, capacity, steps_per_piece)
            serialized_ids = ragged.to_binary(
                ids, _ID_BYTES * ragged.lengths_to_offsets(length)
            )
            columns = [
                pool["doc_id"].take(doc),
                piece.astype(np.int32),
                start,
                length,
                serialized_ids,
            ]
            pieces = pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            ).take(order)
            yield pieces.add_column(
                4, "sequence_id", sequence + base_sequence_id
            ).add_column(5, "offset", offset)
            base_sequence_id += int(sequence[-1]) + 1

    # Salt duplicate rows with their source partition id to avoid skewing a single pool.
    pool_hash = F.xxhash64(
        "id", "variant", F.when(F.col("variant") != 0, F.spark_partition_id())
    )
    pooled = wrap_documents(docs).select(
        F.pmod(pool_hash, F.lit(estimate_partition_count(docs, pool_bytes))).alias(
            "pool"
        ),
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.col("row.text").cast("string").alias("text"),
    )
    ordered = pooled.repartition("pool").sortWithinPartitions("pool", "doc_id", "text")
    return ordered.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a pool's batches into one, or into several if duplicates have pushed it over ``max_bytes``."""
    buffer = []
    for batch in batches:
        if buffer and sum(part.nbytes for part in (*buffer, batch)) > max_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]


def _split_into_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Split documents to fit ``capacity``, returning each piece's document index, piece index, start and length."""
    counts = -(-lengths // capacity)
    doc = ragged.parent_indices(counts)
    piece = ragged.concat_ranges(0, counts)
    end = lengths[doc] - (counts[doc] - 1 - piece) * capacity
    start = np.maximum(end - capacity, 0)
    return doc, piece, start, end - start


def _place(
    lengths: np.ndarray, capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, ...]:
    """Bin-pack the pieces and return their indices in packed order, with their sequence numbers and offsets."""
    short = lengths[lengths < capacity].tolist()
    sequences = pack_sizes(short, capacity, steps_per_piece * len(short)) + [
        [capacity]
    ] * (len(lengths) - len(short))
    sizes = np.fromiter(chain.from_iterable(sequences), np.int64)
    counts = np.array([len(s) for s in sequences])
    order = np.empty(len(lengths), np.int64)
    order[np.argsort(sizes, kind="stable")] = np.argsort(lengths, kind="stable")
    sequence = ragged.parent_indices(counts)
    offsets = ragged.lengths_to_offsets(sizes)
    return (
        order,
        sequence,
        offsets[:-1] - offsets[ragged.lengths_to_offsets(counts)[sequence]],
    )
