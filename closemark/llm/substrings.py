"""Substring deduplication: remove repeated passages such as boilerplate, licences and long quotations.

Each fixed-size sliding window of words gets a Rabin-Karp hash. Spark groups and counts the windows by hash. Every
occurrence after the first is a duplicate, and overlapping duplicates are merged into maximal spans.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.functions.structs import evaluate_fields_once
from closemark.llm import ragged
from closemark.llm.corpus import (
    wrap_documents,
    estimate_partition_count,
    unwrap_documents,
)
from closemark.llm.parcels import PACKED_RECORDS_SCHEMA, Route
from closemark.llm.texts import (
    CHUNK_BYTES,
    Words,
    map_texts,
    iter_text_chunks,
    window_hashes,
)
from closemark.operators.lookup import Lookup
from closemark.scratch import releasing_shuffles

WINDOW_WORDS = 20


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Matching uses the original input.
    Every row is returned, with ``text`` rewritten and these columns added, replacing any of the same name:
    ``n_words`` (before removal), ``n_removed``, and ``removed_spans`` (zero-based word ranges ``[start, end)``).
    Whitespace outside the removed ranges is preserved.

    Null texts and texts shorter than a window are unchanged. Texts are processed in full regardless of length.
    Null ids sort last. Rows with the same id and text are treated as one document and get the same result. Different
    texts with the same id are ordered by hash. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    wrapped = wrap_documents(docs)
    texts = wrapped.select(
        "id", "variant", F.col("row.text").cast("string").alias("text")
    )
    with releasing_shuffles(docs.sparkSession):
        spans = Lookup(
            _find_repeated_spans(
                texts, window, estimate_partition_count(docs, chunk_bytes), chunk_bytes
            ),
            ["id", "variant"],
        )

    deduplicated = map_texts(
        _remove_spans,
        "text string, n_words long, n_removed long",
        *map(F.col, ["row.text", "starts", "ends"]),
    )
    removed_spans = F.zip_with(
        "starts",
        "ends",
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return unwrap_documents(
        spans.attach(wrapped, "left").select("*", evaluate_fields_once(deduplicated)),
        **{name: F.col(name) for name in ("text", "n_words", "n_removed")},
        removed_spans=F.coalesce(removed_spans, F.array()),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, n_buckets: int, chunk_bytes: int
) -> DataFrame:
    """Return the spans to remove, omitting documents that have none.

    Each chunk is deduplicated locally and emits only the first occurrence of each window. This limits skew: even
    a window that occurs throughout the corpus adds at most one record per chunk to its bucket.
    """
    window_route = Route.to_buckets("window", 4, n_buckets, texts)
    duplicate_route = Route.to_buckets("repeat", 4, n_buckets, texts)

    def pack_duplicates(
        ids: np.ndarray, variants: np.ndarray, starts: np.ndarray
    ) -> pa.RecordBatch:
        ids, variants, starts, ends = _merge_spans(
            ids, variants, starts, starts + window
        )
        bucket = (
            pd.util.hash_array(ids ^ variants, categorize=False) % np.uint64(n_buckets)
        ).view(np.int64)
        return duplicate_route.pack(bucket, ids, variants, starts, ends - starts)

    def hash_chunk(chunk: pa.RecordBatch) -> list[pa.RecordBatch]:
        ids = chunk["id"].to_numpy()
        variants = chunk["variant"].to_numpy()
        words = Words.of(chunk["text"])
        counts = np.maximum(words.counts - window + 1, 0) * ragged.flag_run_starts(
            ids, variants
        )
        starts = ragged.concat_ranges(words.offsets[:-1], counts)
        hashes, bucket = window_hashes(words, starts, starts + window, n_buckets)
        doc_idx = ragged.parent_indices(counts)
        starts -= words.offsets[doc_idx]
        is_duplicate = pd.Series(hashes).duplicated().to_numpy()
        is_first = ~is_duplicate
        return [
            pack_duplicates(
                ids[doc_idx[is_duplicate]],
                variants[doc_idx[is_duplicate]],
                starts[is_duplicate],
            ),
            window_route.pack(
                bucket[is_first],
                hashes[is_first],
                ids[doc_idx[is_first]],
                variants[doc_idx[is_first]],
                starts[is_first],
            ),
        ]

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"], chunk_bytes):
                yield from hash_chunk(batch[rows])

    def find_duplicates(_: int, packed: pa.Table) -> Iterator[pa.RecordBatch]:
        records = window_route.unpack(packed)
        codes = pd.factorize(records[0])[0]
        records = records[:, np.bincount(codes)[codes] > 1]
        hashes, *locations = records[:, np.lexsort(records[:0:-1])]
        # Copies of a row read by different tasks emit the same location, which must not count as a duplicate passage.
        is_duplicate = pd.Series(
            hashes
        ).duplicated().to_numpy() & ragged.flag_run_starts(*locations)
        yield pack_duplicates(*(field[is_duplicate] for field in locations))
        yield from window_route.others(packed)

    def merge_duplicates(_: int, packed: pa.Table) -> Iterator[pa.RecordBatch]:
        records = duplicate_route.unpack(packed)
        ids, variants, starts, lengths = records[:, np.lexsort(records[2::-1])]
        ids, variants, starts, ends = _merge_spans(
            ids, variants, starts, starts + lengths
        )
        doc_offsets = np.flatnonzero(ragged.flag_run_starts(ids, variants))
        bounds = [
            ragged.to_lists(bound.astype(np.int32), np.append(doc_offsets, len(ids)))
            for bound in (starts, ends)
        ]
        yield pa.record_batch(
            [ids[doc_offsets], variants[doc_offsets], *bounds],
            ["id", "variant", "starts", "ends"],
        )

    # Sort so that each chunk sees its earliest occurrences first and chunk boundaries are stable across task retries.
    hashed = texts.sortWithinPartitions("id", "variant").mapInArrow(
        hash_windows, PACKED_RECORDS_SCHEMA
    )
    duplicates = window_route.deliver(hashed, find_duplicates, PACKED_RECORDS_SCHEMA)
    return duplicate_route.deliver(
        duplicates,
        merge_duplicates,
        "id long, variant long, starts array<int>, ends array<int>",
    )


def _merge_spans(
    ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each document. The input must be sorted by document and start."""
    shift = np.cumsum(ragged.flag_run_starts(ids, variants)) << 32
    is_start = np.ones(len(ids), bool)
    is_start[1:] = (starts + shift)[1:] > np.maximum.accumulate(ends + shift)[:-1]
    return (
        ids[is_start],
        variants[is_start],
        starts[is_start],
        np.maximum.reduceat(ends, np.flatnonzero(is_start)),
    )


def _remove_spans(
    texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array
) -> pa.StructArray:
    """Remove each span with its trailing whitespace, or with its leading whitespace if the span ends the text."""
    words = Words.of(texts)
    (starts, offsets), (ends, _) = ragged.from_lists(span_starts), ragged.from_lists(
        span_ends
    )
    doc_idx = ragged.parent_indices(np.diff(offsets))
    first_word = words.offsets[doc_idx] + starts
    last_word = words.offsets[doc_idx] + ends - 1
    at_end = ends == words.counts[doc_idx]
    byte_starts = np.where(
        at_end & (starts > 0), words.ends[first_word - 1], words.starts[first_word]
    )
    byte_ends = np.where(
        at_end, words.ends[last_word], words.starts[last_word + ~at_end]
    )

    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    cleaned_texts = ragged.to_binary(
        retained_bytes,
        words.text_offsets
        - ragged.lengths_to_offsets(byte_ends - byte_starts)[offsets],
    )
    cleaned_texts = pc.if_else(texts.is_valid(), cleaned_texts.view(pa.string()), None)
    columns = [cleaned_texts, words.counts, ragged.segment_sums(ends - starts, offsets)]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
