"""Per-document sets of word shingles, sorted by ascending document frequency."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.llm import ragged
from closemark.llm.corpus import estimate_partition_count
from closemark.llm.parcels import PACKED_RECORDS_SCHEMA, Route
from closemark.llm.texts import Words, iter_text_chunks, window_hashes

_SHINGLE_SETS_SCHEMA = "node long, doc_id long, size long, tokens array<long>, fingerprint binary, sketch array<long>, usual double"
_NUM_MIN_HASHES = 4

# A token packs a frequency level, a bucket and an index within that bucket. The last two each use this many bits.
_FIELD_BITS = 24
_LEVELS_PER_DOUBLING = 512


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_percent: int, chunk_bytes: int
) -> DataFrame:
    """Build one shingle set row per document in a single pass, without shuffling the texts.

    ``node`` is a unique row id and ``size`` is the distinct shingle count. ``tokens`` encodes the shingles that
    also occur in other rows, rarest first; the rest cannot match and are only counted. ``tokens`` is empty if the
    row has a null id, or shares less than ``threshold_percent`` of its shingles and so cannot meet that similarity
    threshold. Among rows with tokens, identical sets have the same ``fingerprint``, similar sets share most MinHash
    values in ``sketch``, and ``usual`` increases with the document frequency of the set's shingles.

    Shingle counts are pre-aggregated per chunk, so common shingles do not create hot keys. When several documents
    in a chunk share a shingle, its token is addressed to a group id, and the group's members are sent separately.
    """
    n_buckets = estimate_partition_count(docs, chunk_bytes)
    if n_buckets > 1 << _FIELD_BITS:
        raise ValueError(
            f"Tokens cannot tell {n_buckets} buckets apart. Raise chunk_bytes for a corpus of this size."
        )
    shingle_route = Route.to_buckets("shingle", 4, n_buckets, docs)
    token_route = Route.to_buckets("answer", 2, n_buckets, docs)
    member_route = Route("member", 2)
    doc_route = Route("document", 4)

    def shingle_chunk(chunk: pa.RecordBatch) -> list[pa.RecordBatch]:
        first_node = chunk["node"][0].as_py()
        n_docs = len(chunk)
        hashes, bucket, codes, doc_idx = _distinct_shingles(
            chunk["text"], shingle_size, n_buckets
        )
        frequency = np.bincount(codes)
        owner_ids = np.where(
            frequency > 1,
            n_docs + np.cumsum(frequency > 1),
            doc_idx[ragged.flag_run_starts(codes)],
        )
        is_member = frequency[codes] > 1
        ids = chunk["doc_id"].fill_null(0).to_numpy()
        has_id = chunk["doc_id"].is_valid().cast(pa.int64()).to_numpy()
        return [
            shingle_route.pack(bucket, hashes, frequency, first_node, owner_ids),
            member_route.pack(
                first_node, owner_ids[codes[is_member]], doc_idx[is_member]
            ),
            doc_route.pack(
                first_node,
                np.arange(n_docs),
                ids,
                has_id,
                np.bincount(doc_idx, minlength=n_docs),
            ),
        ]

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"], chunk_bytes):
                yield from shingle_chunk(batch[rows])

    def assign_tokens(bucket: int, packed: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes, counts, first_node, owner_ids = shingle_route.unpack(packed)
        codes = pd.factorize(hashes)[0]
        frequency = np.bincount(codes, counts)[codes]
        is_shared = frequency > 1
        level = (_LEVELS_PER_DOUBLING * np.log2(frequency[is_shared])).astype(np.int64)
        tokens = ((level << _FIELD_BITS) + bucket << _FIELD_BITS) + pd.factorize(
            hashes[is_shared], sort=True
        )[0]
        yield token_route.pack(first_node[is_shared], owner_ids[is_shared], tokens)
        yield from shingle_route.others(packed)

    def assemble_sets(first_node: int, packed: pa.Table) -> Iterator[pa.RecordBatch]:
        node_offsets, ids, has_id, sizes = doc_route.unpack(packed)
        doc_idx, tokens = _group_tokens_by_document(
            len(ids), *token_route.unpack(packed), *member_route.unpack(packed)
        )
        lengths = np.bincount(doc_idx, minlength=len(ids))
        lengths[(100 * lengths < threshold_percent * sizes) | (has_id == 0)] = 0
        tokens = tokens[lengths[doc_idx] > 0]
        offsets = ragged.lengths_to_offsets(lengths)
        nodes = first_node + node_offsets
        fingerprints = [None] * len(ids)
        for row in np.flatnonzero(lengths):
            doc_tokens = tokens[offsets[row] : offsets[row + 1]]
            doc_tokens.sort()
            fingerprints[row] = (
                xxhash.xxh3_128_digest(doc_tokens)
                if len(doc_tokens) == sizes[row]
                else nodes[row].tobytes()
            )
        yield pa.record_batch(
            {
                "node": nodes,
                "doc_id": pa.array(ids, mask=has_id == 0),
                "size": sizes,
                "tokens": ragged.to_lists(tokens, offsets),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "sketch": _compute_min_hashes(tokens, offsets),
                "usual": ragged.segment_sums(tokens >> 2 * _FIELD_BITS, offsets)
                / (sizes + 1),
            }
        )

    # Sort so that row ids and chunk boundaries are deterministic across task retries.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    numbered = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "node", F.monotonically_increasing_id()
    )
    return token_route.deliver(
        shingle_route.deliver(
            numbered.mapInArrow(shingle_partition, PACKED_RECORDS_SCHEMA),
            assign_tokens,
            PACKED_RECORDS_SCHEMA,
        ),
        assemble_sets,
        _SHINGLE_SETS_SCHEMA,
    )


def _distinct_shingles(
    texts: pa.Array, shingle_size: int, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the hash and bucket of each distinct shingle, and the sorted (shingle index, text index) pairs."""
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = ragged.concat_ranges(words.offsets[:-1], counts)
    doc_idx = ragged.parent_indices(counts)
    hashes, bucket = window_hashes(
        words,
        starts,
        np.minimum(starts + shingle_size, words.offsets[doc_idx + 1]),
        n_buckets,
    )
    codes, distinct_hashes = pd.factorize(hashes)
    bucket_by_code = np.empty(len(distinct_hashes), np.int64)
    bucket_by_code[codes] = bucket
    pairs = np.sort(codes * len(texts) + doc_idx)
    return (
        distinct_hashes,
        bucket_by_code,
        *np.divmod(pairs[ragged.flag_run_starts(pairs)], len(texts)),
    )


def _compute_min_hashes(tokens: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    non_empty = offsets[1:] > offsets[:-1]
    min_hashes = []
    for _ in range(_NUM_MIN_HASHES):
        tokens = pd.util.hash_array(tokens, categorize=False).view(np.int64)
        min_hashes.append(np.minimum.reduceat(tokens, offsets[:-1][non_empty]))
    return ragged.to_lists(
        np.column_stack(min_hashes).ravel(),
        ragged.lengths_to_offsets(_NUM_MIN_HASHES * non_empty),
    )


def _group_tokens_by_document(
    n_docs: int,
    owner_ids: np.ndarray,
    tokens: np.ndarray,
    group_ids: np.ndarray,
    member_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (document index, token) pairs sorted by document, expanding each group's token to its members."""
    token_by_owner = np.zeros(owner_ids.max(initial=0) + 1, np.int64)
    token_by_owner[owner_ids] = tokens
    is_doc = owner_ids < n_docs
    doc_idx = np.append(owner_ids[is_doc], member_idx)
    tokens = np.append(tokens[is_doc], token_by_owner[group_ids])
    order = np.argsort(doc_idx.astype(np.min_scalar_type(n_docs)), kind="stable")
    return doc_idx[order], tokens[order]
