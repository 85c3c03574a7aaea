import hashlib
import random

import pytest

from closemark.llm import queries
from closemark.llm.parcels import MAX_FAN_OUT
from closemark.llm.substrings import remove_repeated_passages
from tests.helpers import assert_same_rows, collect_records, settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_prose,
    with_clashing_columns,
    brute_force_remaining_words,
    split_words,
)


def test_sample_corpus_deduplication_matches_brute_force(spark, data_dir, documents):
    remaining = brute_force_remaining_words(documents)
    digests = {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in remaining.items()
    }
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in documents}
    expected = [
        (doc_id, count, count - len(remaining[doc_id]), digests[doc_id])
        for doc_id, count in word_counts.items()
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize("fan_out", ["1000", "2"])
def test_chunked_deduplication_matches_brute_force_across_fan_outs(
    spark, as_if_huge, fan_out
):
    rng = random.Random(1)
    footer = generate_prose(0, 30)
    texts = [
        " ".join(rng.choices("abc", k=rng.randrange(40))) + f"\n{footer}" * (n % 3 == 0)
        for n in range(90)
    ]
    rows = list(
        zip(
            rng.sample(range(-500, 500), 98),
            [*texts, *EDGE_CASE_TEXTS, generate_prose(1, 50_000) + " " + footer],
        )
    )
    with settings(spark, {MAX_FAN_OUT.key: fan_out}):
        result = remove_repeated_passages(
            frame(spark, rows).repartition(5), window=6, chunk_bytes=20_000
        )
    assert {
        row["doc_id"]: split_words(row["text"]) for row in collect_records(result)
    } == brute_force_remaining_words(rows, 6)


def test_merges_overlapping_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\ta b  c\nd  y\n\na b c\n"),
        (3, "b c d"),
        (4, "z z z z z"),
    ]
    result = {
        row.pop("doc_id"): row
        for row in collect_records(
            remove_repeated_passages(frame(spark, rows), window=3)
        )
    }
    assert result[1] == {
        "text": "a b c d",
        "n_words": 4,
        "n_removed": 0,
        "removed_spans": [],
    }
    assert result[2]["removed_spans"] == [
        {"start": 1, "end": 5},
        {"start": 6, "end": 9},
    ]
    assert [result[doc_id]["text"] for doc_id in (2, 3, 4)] == [" x\ty\n", "", "z"]


@pytest.mark.parametrize("tasks", [1, 7])
def test_handles_null_and_duplicate_ids_with_clashing_columns(spark, tasks):
    rows = [
        (None, "a b u"),
        (None, "p q"),
        (7, "a b c"),
        (7, "a b c"),
        (8, "x a b"),
        (8, "y z"),
        (9, None),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(frame(spark, rows).coalesce(tasks)), window=2
    )
    expected_texts = ["u", "p q", "a b c", "a b c", "x", "y z", None]
    expected = [
        (doc_id, text, "extra", "extra")
        for (doc_id, _), text in zip(rows, expected_texts)
    ]
    assert_same_rows(result.select("doc_id", "text", "row", "`a.b`"), expected)
    assert result.columns.count("n_words") == 1


def test_empty_input(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []
