from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from closemark.llm import queries
from closemark.llm.token_counts import (
    TokenTotals,
    count_tokens,
    as_deletes,
    as_inserts,
    revised,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_prose,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id long, source string, lang string, text string"
COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)


@pytest.fixture
def store(spark, tmp_path):
    return TokenTotals(spark, str(tmp_path / "totals"))


def test_inserts_deletes_and_updates_match_full_recompute(
    spark, store, vocabulary, tiktoken_ids
):
    def compute_counts(rows, version="v1"):
        return count_tokens(
            with_clashing_columns(frame(spark, rows, DOCS_SCHEMA)),
            {version: vocabulary},
        )

    unchanged = [(None, "web", None, text) for text in EDGE_CASE_TEXTS * 2] + [
        (1, None, "en", generate_prose(0, 50_000))
    ]
    deleted = [(2, "gone", "fr", "bye")]
    before = [(3, "news", "en", "old")]
    after = [(3, "news", "de", "ganz neu")]
    store.commit(as_inserts(compute_counts(unchanged + deleted + before)), 0)
    store.commit(as_deletes(compute_counts(deleted)), 1)
    store.commit(revised(compute_counts(before), compute_counts(after, "v2")), 5)

    groups = defaultdict(list)
    for doc_id, source, lang, text in unchanged + after:
        groups[source, lang, "v2" if doc_id == 3 else "v1"].append(text or "")
    expected = [
        (
            *key,
            len(texts),
            sum(len(tiktoken_ids(text)) for text in texts),
            len("".join(texts).encode()),
        )
        for key, texts in groups.items()
    ]
    assert_same_rows(store.totals(), expected)


def test_token_counts_match_both_reference_tokenizers(spark, tiktoken_ids, library_ids):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 500), "ab" * 5_000]
    docs = frame(spark, [(1, "web", "en", text) for text in texts], DOCS_SCHEMA)
    totals = queries.token_totals_after(spark, [(0, docs.limit(0), docs)] * 2).select(
        "tokenizer_version", "n_tokens"
    )
    encoders = {
        queries.PACKING_TOKENIZER: library_ids,
        queries.MULTILINGUAL_RANKS: tiktoken_ids,
    }
    assert_same_rows(
        totals,
        [
            (name, sum(len(encode(text)) for text in texts))
            for name, encode in encoders.items()
        ],
    )


def test_commit_is_idempotent_across_restarts(spark, store):
    changes = as_inserts(frame(spark, [("web", "en", "v1", 10, None)], COUNTS_SCHEMA))
    assert [store.commit(changes, batch_id) for batch_id in (0, 0, 1)] == [
        True,
        False,
        True,
    ]
    assert not TokenTotals(spark, store.folder).commit(changes, 0)
    assert_same_rows(store.totals(), [("web", "en", "v1", 2, 20, 0)])


def test_out_of_order_batches_are_applied_exactly_once(spark, store):
    def make_batch(batch_id):
        return as_inserts(
            frame(spark, [("web", "en", "v1", 10**batch_id, 1)], COUNTS_SCHEMA)
        )

    committed = [
        store.commit(make_batch(batch_id), batch_id) for batch_id in (2, 0, 2, 1, 0)
    ]
    assert committed == [True, True, False, True, False]
    assert_same_rows(store.totals(), [("web", "en", "v1", 3, 111, 3)])


def test_failed_batch_is_applied_exactly_once_on_retry(spark, store):
    changes = as_inserts(
        frame(spark, [("web", "en", "v1", 10, 40)], COUNTS_SCHEMA)
    ).repartition(2)
    store.commit(changes, 0)
    with pytest.raises(Exception, match="on purpose"):
        store.commit(
            changes.withColumn(
                "n_tokens", F.raise_error(F.lit("on purpose")).cast("long")
            ),
            1,
        )
    assert_same_rows(store.totals(), [("web", "en", "v1", 1, 10, 40)])
    assert store.commit(changes, 1)
    assert_same_rows(store.totals(), [("web", "en", "v1", 2, 20, 80)])


def test_uncommitted_batch_directory_is_ignored(spark, store, tmp_path):
    (tmp_path / "totals" / f"totals-{7:019d}-batch-0").mkdir(parents=True)
    assert store.commit(as_inserts(frame(spark, [], COUNTS_SCHEMA)), 0)
    assert store.totals().collect() == []


def test_stream_commits_micro_batches(spark, store, tmp_path):
    changes = as_inserts(frame(spark, [("web", "en", "v1", 3, 9)], COUNTS_SCHEMA))
    input_dir = str(tmp_path / "feed")
    for _ in range(2):
        changes.write.mode("append").parquet(input_dir)
        writer = (
            spark.readStream.schema(changes.schema)
            .parquet(input_dir)
            .writeStream.foreachBatch(store.commit)
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
    assert_same_rows(store.totals(), [("web", "en", "v1", 2, 6, 18)])
