import hashlib
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closemark.llm import bpe, queries
from closemark.llm.tokenizing import JsonTokenizer, encode_texts, resolve_tokenizer_path
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_prose,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"aB1.,'~^<é東 \n\t\r  \x85\x1c",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "🙂",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=20, max_size=20
)


def reference_bpe_encode(data, ranks):
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_sample_corpus_matches_tiktoken_and_round_trips(
    spark, data_dir, documents, tiktoken_ids
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = ((doc_id, text, tiktoken_ids(text)) for doc_id, text in documents)
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)


@settings(deadline=None, max_examples=25)
@given(texts=TEXTS)
def test_fragment_encoding_matches_tiktoken_and_huggingface(
    texts, vocabulary, tiktoken_ids, json_tokenizer, library_ids
):
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == list(
        map(tiktoken_ids, texts)
    )
    assert encode_texts(pa.array(texts), json_tokenizer).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 3), st.text("ab", max_size=30))
    ),
)
def test_prefix_table_edits_and_appends_match_reference_for_any_ranks(tokens, edits):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(str.encode, tokens)]
        )
    }
    table = bpe.PrefixTable(bpe.ByteBPE(ranks))
    for offset, num_removed, inserted in edits:
        piece = (
            table.piece[:offset]
            + inserted.encode()
            + table.piece[offset + num_removed :]
        )
        assert table.change_to(piece).ids() == reference_bpe_encode(piece, ranks)
        assert table.append(b"ab").ids() == reference_bpe_encode(piece + b"ab", ranks)


def test_prefix_table_recomputes_only_near_edit(vocabulary, tiktoken_ids):
    letters = "".join(filter(str.isalpha, generate_prose(0, 5_000)))
    edited = letters[:10_000] + "xyz" + letters[10_001:]
    table = bpe.PrefixTable(vocabulary).append(letters.encode())
    with mock.patch.object(table, "_fill", wraps=table._fill) as fill_spy:
        assert table.change_to(edited.encode()).ids() == tiktoken_ids(edited)
    assert fill_spy.call_count <= 3


@settings(deadline=None, max_examples=40)
@given(prefixes=TEXTS, removed=TEXTS, inserted=TEXTS, suffixes=TEXTS)
def test_incremental_reencoding_matches_full_encoding(
    prefixes, removed, inserted, suffixes, vocabulary, tiktoken_ids
):
    before, after = (
        [*map("".join, zip(prefixes, middles, suffixes))]
        for middles in (removed, inserted)
    )
    before = [*before, *prefixes, *after, *suffixes]
    after = [*after, *after, *prefixes, *after]
    previous_ids = pa.array(map(tiktoken_ids, before), pa.list_(pa.int64()))
    assert bpe.reencode_texts(
        pa.array(after), previous_ids, vocabulary
    ).to_pylist() == list(map(tiktoken_ids, after))


def test_reencodes_only_words_near_edit_or_append(vocabulary, tiktoken_ids):
    text = generate_prose(0, 20_000)
    edited = [text[:50_000] + "xyz" + text[50_001:], text + "ing on"]
    with mock.patch.object(bpe, "encode_texts", wraps=encode_texts) as encode_spy:
        ids = bpe.reencode_texts(
            pa.array(edited), pa.array([tiktoken_ids(text)] * 2), vocabulary
        )
    assert ids.to_pylist() == list(map(tiktoken_ids, edited))
    assert all(len(span) < 40 for span in encode_spy.call_args.args[0].to_pylist())


def test_reencode_handles_edge_case_texts_and_invalid_ids(
    spark, vocabulary, tiktoken_ids
):
    rows = [
        (text, ids)
        for text in EDGE_CASE_TEXTS
        for ids in (None, [], [None], [-1], tiktoken_ids(text))
    ]
    result = frame(spark, rows, "text string, ids array<int>").select(
        "text", bpe.reencode(F.col("text"), F.col("ids"), vocabulary)
    )
    assert_same_rows(result, [(text, tiktoken_ids(text)) for text, _ in rows])


def test_round_trips_edge_case_long_and_duplicate_texts_with_clashing_columns(
    spark, vocabulary, tiktoken_ids
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a" * 100_000, " " * 50_000 + "x"]
    docs = with_clashing_columns(frame(spark, [(None, text) for text in texts]))
    encoded_df = docs.withColumn("ids", bpe.encode(F.col("text"), vocabulary))
    result = encoded_df.select("text", "ids", bpe.decode(F.col("ids"), vocabulary))
    assert_same_rows(
        result, [(text, tiktoken_ids(text), (text or "").encode()) for text in texts]
    )
    assert (
        frame(spark, [])
        .select(bpe.encode_and_decode(F.col("text"), vocabulary))
        .collect()
        == []
    )


def test_decode_returns_null_for_invalid_ids(spark, vocabulary):
    partial_utf8_ids = [vocabulary.ranks[b"\xc3"]]
    ids_df = frame(
        spark,
        [(ids,) for ids in (None, [], [None], [-1], [10**6], partial_utf8_ids)],
        "ids array<int>",
    )
    decoded = collect_rows(ids_df.select(bpe.decode(F.col("ids"), vocabulary)))
    assert decoded == [(None,), (b"",), (None,), (None,), (None,), (b"\xc3",)]


def test_long_fragments_match_huggingface(json_tokenizer, library_ids):
    texts = ["short " + "ab" * 5_000 + " short", "\n" * 9_000]
    assert encode_texts(pa.array(texts), json_tokenizer).to_pylist() == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        JsonTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
