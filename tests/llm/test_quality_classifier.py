import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closemark.llm import queries
from closemark.llm.attention import GatedAttention
from closemark.llm.quality_classifier import (
    extract_passage_features,
    quality_score,
    train_classifier,
)
from tests.helpers import assert_same_rows, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_prose,
    with_clashing_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def spoiled(seed, n_passages, corrupt_index):
    """Generate synthetic prose, corrupting the passage at ``corrupt_index`` unless it is None."""
    words = split_words(generate_prose(seed, 64 * n_passages))
    return " ".join(
        word + "$$" * (i // 64 == corrupt_index) for i, word in enumerate(words)
    )


def score_texts(spark, texts, model):
    docs = with_clashing_columns(frame(spark, [(None, text) for text in texts]))
    return collect_records(
        docs.select(quality_score(F.col("text"), model).alias("result")).select(
            "result.*"
        )
    )


@pytest.fixture(scope="module")
def sample_scores(spark, data_dir):
    return queries.quality_scores(spark, data_dir).toArrow()


def test_held_out_recall_is_high_for_both_classes(
    sample_scores, documents, quality_labels
):
    rows = sample_scores.to_pylist()
    assert len(rows) == len(documents)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and quality_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9


def test_held_out_labels_do_not_affect_scores(
    spark, data_dir, tmp_path, sample_scores, quality_labels
):
    flipped = [
        label ^ (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, label in quality_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(quality_labels), "quality": flipped}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), sample_scores)


def test_attention_identifies_corrupt_passage_in_long_text(spark):
    docs = frame(
        spark, [(n, spoiled(n, 8, n % 8 if n < 100 else None)) for n in range(200)]
    )
    model = train_classifier(
        docs, frame(spark, [(n, int(n >= 100)) for n in range(200)], LABELS_SCHEMA)
    )
    corrupt, clean = score_texts(
        spark, [spoiled(999, 40, 39), spoiled(999, 40, None)], model
    )
    assert corrupt["score"] < 0.3 and clean["score"] > 0.7
    assert (corrupt["n_passages"], corrupt["key_passage"]) == (40, 39)


def test_gradients_match_finite_differences():
    instances = np.random.default_rng(0).normal(size=(7, 3))
    offsets = np.array([0, 1, 4, 7])
    labels = np.eye(3)[1]
    model = GatedAttention.fit(instances, offsets, labels, steps=0)

    def compute_loss():
        scores = model.forward(instances, offsets).scores
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(instances, offsets, labels).items():
        step = np.random.default_rng(1).normal(scale=1e-7, size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        generate_prose(0, 300),
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a a a a",
        generate_prose(1, 65),
    ]
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts))[0], np.vstack(per_text_features)
    )


def test_training_sample_is_bounded_and_excludes_invalid_rows(spark):
    docs = [
        (1, "a b"),
        (1, "a b"),
        (2, "c d"),
        (3, None),
        (4, " "),
        (5, "e f"),
        (None, "g h"),
        (6, "x" * 500),
    ]
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, None),
        (None, 1),
        (6, 0),
        (7, 1),
    ]
    docs = with_clashing_columns(frame(spark, docs))
    labels = with_clashing_columns(frame(spark, labels, LABELS_SCHEMA))
    with mock.patch.object(GatedAttention, "fit") as mock_fit:
        train_classifier(docs, labels, max_bytes=100)
        train_classifier(docs.filter("doc_id <= 2"), labels, max_rows=1)
    assert mock_fit.call_args_list[0].args[2].tolist() == [1, 0.5]
    assert len(mock_fit.call_args_list[1].args[2]) == 1


def test_only_blank_texts_score_low_without_labels(spark):
    model = train_classifier(frame(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert [row["score"] for row in score_texts(spark, EDGE_CASE_TEXTS, model)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]
    assert score_texts(spark, [], model) == []
