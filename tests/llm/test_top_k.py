import math
import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from closemark.llm import queries
from closemark.llm.top_k import SortedLists, select_top_candidates, quantize, top_k
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import frame, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )


def test_top_k_matches_brute_force_on_sample_embeddings(spark, data_dir):
    embeddings = collect_rows(
        pq.read_table(f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"])
    )
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)


def test_handles_ties_duplicates_and_large_components_across_blocks(spark):
    rng = random.Random(0)
    vectors = [
        [rng.randint(-2, 2) for _ in range(rng.choice([0, 3, 4, 4]))]
        for _ in range(100)
    ]
    rows = list(
        enumerate(
            [
                *vectors,
                *[[2, 2, 0, -1]] * 50,
                [2**20 + 1, 3],
                [2**29 + 1, -1],
                [2**30 + 1, 1],
            ],
            -20,
        )
    )
    df = frame(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(top_k(df, df, 4, block_rows=30), brute_force_top_k(rows, rows, 4))


def test_scan_terminates_early_when_dimensions_are_correlated():
    rng = np.random.default_rng(0)
    values = np.floor(
        rng.exponential(1_000, (5_000, 1)) + rng.uniform(0, 50, (5_000, 6))
    )
    sorted_lists = SortedLists(values)
    weights = np.array([[1.0, 2, 3, 1, 0, 2]])
    ((_, top_indices),) = select_top_candidates(
        weights, sorted_lists, np.array([-1]), 5
    )
    assert set(top_indices) == set(np.argsort(values @ weights[0])[-5:])
    assert sorted_lists.depth < 100


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [0, 9]),
        (2, [3, 0]),
        (3, None),
        (4, [1, None]),
        (None, [5, 5]),
    ]
    df = with_clashing_columns(frame(spark, rows, VECTORS_SCHEMA))
    assert_same_rows(top_k(df, df, 5), [(1, 1, 2, 3), (2, 1, 1, 3)])


def test_score_saturates_on_int64_overflow(spark):
    df = frame(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])], VECTORS_SCHEMA)
    assert_same_rows(
        top_k(df.filter("vec_id = 1"), df, 2),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))],
    )


def test_quantize_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized = frame(
        spark, [(vector,) for vector in vectors], "vector array<float>"
    ).select(quantize(F.col("vector")))
    assert collect_rows(quantized) == [([128, -1],), ([],), *[(None,)] * 4]


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = frame(spark, [], VECTORS_SCHEMA)
    one_row_df = frame(spark, [(1, [1])], VECTORS_SCHEMA)
    for query_df, candidate_df in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert top_k(query_df, candidate_df, 3).collect() == []
