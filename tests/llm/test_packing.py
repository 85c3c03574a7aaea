import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from closemark.llm import queries
from closemark.llm.bin_completion import pack_best_fit_decreasing, pack_sizes
from closemark.llm.packing import pack_documents
from tests.helpers import assert_same_rows, get_executed_plan, collect_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    generate_prose,
    with_clashing_columns,
)


def min_bin_count(sizes, capacity):
    """Return the optimal bin count by dynamic programming, minimizing (bin count, last bin's load) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = [
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def expected_pieces(rows, library_ids, capacity):
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in pieces:
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(1, 30), max_size=10)
    | st.lists(st.integers(6, 15), min_size=8, max_size=10)
)
def test_unbounded_search_finds_optimal_bin_count(sizes):
    bins = pack_sizes(sizes, 30)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert len(bins) == min_bin_count(sizes, 30)


def test_search_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [4, 4, 3, 3, 3, 3] * 50
    assert (
        len(pack_best_fit_decreasing(sizes, 10))
        == len(pack_sizes(sizes, 10, steps=5))
        == 117
    )
    assert len(pack_sizes(sizes, 10, steps=20 * len(sizes))) == 100


def test_sample_corpus_packing_is_lossless_and_near_optimal(
    spark, data_dir, documents, library_ids
):
    pieces = queries.packed_pieces(spark, data_dir).toArrow()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(documents, library_ids, 2_048)
    ]
    assert_same_rows(pieces.drop_columns(["sequence_id", "offset"]), expected)
    lengths = sequence_lengths(pieces.to_pylist())
    assert max(lengths) <= 2_048 and len(lengths) <= sum(lengths) / 2_048 + 2


def test_packs_edge_case_rows_across_multiple_pools(spark, json_tokenizer, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, generate_prose(0, 3_000)),
        (21, " a" * 15),
        *[(22, generate_prose(1, 5))] * 60,
    ]
    docs = with_clashing_columns(frame(spark, rows))
    pieces = pack_documents(
        docs, json_tokenizer, end_id=0, capacity=16, pool_bytes=4_000
    ).toArrow()
    assert_same_rows(
        pieces.drop_columns(["sequence_id", "offset"]),
        expected_pieces(rows, library_ids, 16),
    )
    assert max(sequence_lengths(pieces.to_pylist())) <= 16


def test_packing_is_order_independent_and_uses_one_shuffle(spark, json_tokenizer):
    rows = [(n, generate_prose(n, n % 9)) for n in range(60)]
    forward_df, reversed_df = (
        pack_documents(frame(spark, input_rows), json_tokenizer, 0, 32, 20, 2_000)
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)
    assert get_executed_plan(forward_df).count("Exchange") == 1


def test_empty_input_returns_no_rows(spark, json_tokenizer):
    assert (
        collect_records(pack_documents(frame(spark, []), json_tokenizer, end_id=0))
        == []
    )
