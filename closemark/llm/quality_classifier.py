"""A learned quality score, using attention-based multiple instance learning over each document's passages."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.llm import ragged
from closemark.llm.attention import GatedAttention
from closemark.llm.texts import Words, map_texts

PASSAGE_WORDS = 64
MAX_TRAINING_ROWS = 8_192
MAX_TRAINING_BYTES = 32 * 1024 * 1024
MIN_SCORE = 0.7

# Byte classes whose relative frequencies are used as passage features. Each punctuation mark is its own class.
_BYTE_CLASSES = (
    *(
        b" ",
        b"\n",
        b"aeiou",
        b"bcdfghjklmnpqrstvwxyz",
        string.ascii_uppercase.encode(),
        string.digits.encode(),
    ),
    *(
        bytes(range(0xC0, 0xE0)),
        bytes(range(0xE0, 0x100)),
        *(char.encode() for char in string.punctuation),
    ),
)
_WORD_BUCKETS = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> GatedAttention | None:
    """Train a classifier on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Spark takes a deterministic sample of whole documents, limited to ``max_rows`` rows and ``max_bytes`` of total
    text, and extracts passage features. The features, not the texts, are collected to the driver for fitting.

    Rows with a null id, any other label or no words are excluded. Rows are deduplicated, and conflicting labels
    are averaged. Other columns are ignored. Returns None if there is no training data.
    """
    labels = labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    targets = labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    texts = docs.select(
        "doc_id", F.col("text").cast("string"), F.xxhash64("text").alias("digest")
    )
    sizes = texts.select(
        "doc_id", "digest", F.octet_length("text").alias("size")
    ).where(F.col("size") <= max_bytes)
    candidates = (
        sizes.join(targets, "doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "digest")
    )
    sample = candidates.limit(max_rows).toArrow()
    sample = sample.filter(
        np.cumsum(sample["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )

    def featurize(chunk: pa.Array) -> pa.StructArray:
        features, counts = extract_passage_features(chunk)
        packed = ragged.to_binary(
            features,
            ragged.lengths_to_offsets(counts) * features.itemsize * features.shape[1],
        )
        return pa.StructArray.from_arrays([counts, packed], ["passages", "features"])

    sampled_docs = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(sample)), ["doc_id", "digest"]
    ).distinct()
    bags = sampled_docs.withColumn(
        "bag", map_texts(featurize, "passages long, features binary", F.col("text"))
    )
    bags = bags.select("doc_id", "digest", "label", "bag.*").toArrow()
    bags = bags.filter(bags["passages"].to_numpy() > 0).sort_by(
        [("doc_id", "ascending"), ("digest", "ascending")]
    )
    if not len(bags):
        return None
    offsets = ragged.lengths_to_offsets(bags["passages"].to_numpy())
    instances = np.frombuffer(
        b"".join(bags["features"].to_pylist()), np.float32
    ).reshape(offsets[-1], -1)
    return GatedAttention.fit(instances, offsets, bags["label"].to_numpy(), seed)


def quality_score(text: Column, model: GatedAttention | None) -> Column:
    """Return a struct of ``score`` (probability of label 1), ``n_passages`` and ``key_passage`` (highest attention).

    Scoring uses every passage regardless of text length, depends only on the text and needs no shuffle. Passage
    indices are zero-based, and ties resolve to the first. A text that is null or has no words scores 0. If ``model``
    is None, every other text scores 1. In both cases ``key_passage`` is null.
    """

    def score_texts(texts: pa.Array) -> pa.StructArray:
        features, counts = extract_passage_features(texts)
        scores = (counts > 0).astype(float)
        key_passages = np.full(len(texts), -1)
        if model and len(features):
            offsets = ragged.lengths_to_offsets(counts[counts > 0])
            result = model.forward(features, offsets)
            scores[counts > 0] = result.scores
            key_passages[counts > 0] = (
                np.lexsort([-result.attention, ragged.parent_indices(counts)])[
                    offsets[:-1]
                ]
                - offsets[:-1]
            )
        columns = [scores, counts, pa.array(key_passages, mask=key_passages < 0)]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_passages", "key_passage"]
        )

    return map_texts(
        score_texts, "score double, n_passages long, key_passage long", text
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages and return one feature row per passage and the passage count per text.

    The features are the relative frequencies of byte classes and hashed words, the fractions of duplicate unigrams,
    bigrams and trigrams, the word count and the mean word length.
    """
    words = Words.of(texts)
    counts = -(-words.counts // PASSAGE_WORDS)
    doc_idx = ragged.parent_indices(counts)
    first_words = (
        words.offsets[doc_idx]
        + ragged.concat_ranges(0, counts) * words.counts[doc_idx] // counts[doc_idx]
    )
    word_offsets = np.append(first_words, len(words.starts))
    n_words = np.diff(word_offsets)
    byte_starts = words.starts[first_words]
    n_bytes = words.ends[word_offsets[1:] - 1] - byte_starts

    hashes = words.hashes()[0]
    passage_idx = ragged.parent_indices(n_words)
    bucket_counts = _histograms(
        passage_idx,
        (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
        len(doc_idx),
        _WORD_BUCKETS,
    )
    bigrams = hashes + _HASH_MULTIPLIER * _lag_within_text(hashes, words.offsets)
    trigrams = hashes + _HASH_MULTIPLIER * _lag_within_text(bigrams, words.offsets)
    duplicate_counts = [
        ragged.segment_sums(
            pd.Series(ngrams + _HASH_MULTIPLIER * scope.astype(np.uint64))
            .duplicated()
            .to_numpy(),
            word_offsets,
        )
        for ngrams, scope in (
            (hashes, passage_idx),
            (bigrams, passage_idx),
            (trigrams, doc_idx[passage_idx]),
        )
    ]
    features = [
        np.sqrt(
            _count_byte_classes(words.data, byte_starts, n_bytes) / n_bytes[:, None]
        ),
        np.sqrt(np.column_stack([bucket_counts, *duplicate_counts]) / n_words[:, None]),
        np.log(np.column_stack([n_words, n_bytes / n_words])),
    ]
    return np.hstack(features, dtype=np.float32), counts


def _lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous word's value for each word, or 0 for the first word of a text."""
    shifted = np.append(np.uint64(0), values)
    shifted[offsets] = 0
    return shifted[:-1]


def _count_byte_classes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(members)] = class_id
    class_ids = byte_to_class[data]
    n_classes = len(_BYTE_CLASSES) + 1
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return np.array(
        [
            np.bincount(class_ids[start:end], minlength=n_classes)
            for start, end in bounds
        ]
    ).reshape(-1, n_classes)


def _histograms(
    row_idx: np.ndarray, bin_idx: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(row_idx * n_bins + bin_idx, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )
