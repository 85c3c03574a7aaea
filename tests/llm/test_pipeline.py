from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    frame,
    brute_force_duplicate_groups,
    with_clashing_columns,
    brute_force_remaining_words,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(
    spark, data_dir, tmp_path, documents, quality_labels, library_ids
):
    segments = (
        corpus_pipeline.run_pipeline(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    outputs = [pq.read_table(tmp_path / name) for name in list(STAGES)[:-1]]
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in outputs
    )
    filtered, classified, deduped, trimmed = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in outputs
    )

    expected_ids = {
        doc_id
        for doc_id, text in documents
        if quality_labels.get(doc_id) == 1 and len(split_words(text)) >= 50
    }
    assert filtered.keys() & quality_labels.keys() == expected_ids
    assert classified.items() <= filtered.items() and len(classified) >= 0.99 * len(
        filtered
    )
    assert deduped == {
        root: classified[root]
        for _, _, root, _ in brute_force_duplicate_groups(list(classified.items()))
    }
    remaining = brute_force_remaining_words(deduped.items())
    assert {key: split_words(text) for key, text in trimmed.items()} == {
        key: words for key, words in remaining.items() if words
    }
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[-1].to_pylist())

    token_counts = Counter()
    for segment in segments:
        token_counts[segment["doc_id"]] += segment["length"]
    assert token_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in trimmed.items()
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [1, 1, 2, None]),
        ("quality_classifier", [1, 1, 2, None]),
        ("near_duplicates", [1, None, 3, 4]),
        ("substring_dedup", [1, 1, 3, 4]),
    ],
)
def test_filter_stage_preserves_columns_on_edge_case_rows(
    spark, data_dir, documents, quality_labels, name, ids
):
    text = max(
        (text for doc_id, text in documents if quality_labels.get(doc_id) == 1), key=len
    )
    docs = with_clashing_columns(
        frame(
            spark, [(1, text), (1, text), (2, text), (None, text), (3, None), (4, "")]
        )
    )
    result = STAGES[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "kept", "n_words", "row"),
        [(doc_id, *["extra"] * 3) for doc_id in ids],
    )
    assert get_executed_plan(result).count("ArrowEvalPython") <= 1


@pytest.mark.parametrize("name", STAGES)
def test_empty_input(spark, data_dir, name):
    assert STAGES[name](spark, frame(spark, []), data_dir).collect() == []
