"""Tests for similarity search, connected components and the market factor against brute-force references."""

import random

import numpy as np
import pytest

from closemark.market import queries
from closemark.operators.components import connected_components
from closemark.operators.similarity import (
    _apply_to_tile_pairs,
    find_similar_pairs,
    build_similarity_edges,
)
from tests.builders import frame
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    settings,
    shuffled_rows,
    run_reference_sql,
)

VECTORS_SCHEMA = "id string, vector array<double>"
EDGES_SCHEMA = "low_id string, high_id string"


@pytest.fixture(scope="module")
def points():
    """Return unit vectors: one-third exact duplicates, a chain of near neighbours on an arc, and the rest random."""
    rng = np.random.default_rng(5)
    angles = np.arange(12) * 0.4
    arc = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 4))])
    matrix = rng.permutation(
        np.vstack(
            [np.tile(rng.normal(size=6), (60, 1)), arc, rng.normal(size=(108, 6))]
        )
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_df(spark, matrix):
    return frame(
        spark,
        VECTORS_SCHEMA,
        [(f"{index:03d}", list(vector)) for index, vector in enumerate(matrix)],
    )


def brute_force_similar_pairs(matrix):
    similarities = matrix @ matrix.T
    return [
        (f"{a:03d}", f"{b:03d}", similarities[a, b])
        for a, b in zip(*np.nonzero(similarities >= 0.9))
        if a < b
    ]


def reference_connected_components(edges):
    components = {}
    for low_id, high_id, *_ in edges:
        merged = components.get(low_id, {low_id}) | components.get(high_id, {high_id})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@pytest.mark.parametrize("tile_bytes", [500, 1 << 20])
def test_every_similar_pair_is_found_once(spark, points, tile_bytes):
    assert_same_rows(
        find_similar_pairs(make_vectors_df(spark, points), 0.9, tile_bytes),
        brute_force_similar_pairs(points),
    )


def test_similarity_edges_preserve_components_with_fewer_rows(spark, points):
    edges = build_similarity_edges(make_vectors_df(spark, points), 0.9, 1500)
    assert_same_rows(
        connected_components(edges),
        reference_connected_components(brute_force_similar_pairs(points)),
    )
    assert edges.count() < len(brute_force_similar_pairs(points)) / 3


def test_distant_tile_pairs_are_pruned(spark):
    angles = np.arange(320) * 2 * np.pi / 320
    circle_vectors = make_vectors_df(
        spark, np.column_stack([np.cos(angles), np.sin(angles)])
    )
    tile_pairs = _apply_to_tile_pairs(
        circle_vectors,
        0.9,
        160,
        lambda tile_pair: tile_pair.select(["low"]).slice(0, 1),
        "low long",
    )
    num_tiles = tile_pairs.distinct().count()
    assert num_tiles >= 32 and tile_pairs.count() < num_tiles**2 / 6


def test_similarity_search_handles_opposite_vectors_and_empty_input(spark):
    opposite_vectors = np.array([[1.0, 0.0], [1.0, 0.0], [-1.0, 0.0], [-1.0, 0.0]])
    assert_same_rows(
        find_similar_pairs(make_vectors_df(spark, opposite_vectors), 0.9, 1),
        brute_force_similar_pairs(opposite_vectors),
    )
    assert find_similar_pairs(frame(spark, VECTORS_SCHEMA, []), 0.9).isEmpty()


def test_connected_components_of_long_chains(spark):
    ordered_ids = [f"a{i:03d}" for i in range(40)]
    shuffled_ids = random.Random(1).sample([f"b{i:03d}" for i in range(40)], 40)
    edges = [
        tuple(sorted(pair))
        for chain in (ordered_ids, shuffled_ids)
        for pair in zip(chain, chain[1:])
    ]
    assert_same_rows(
        connected_components(frame(spark, EDGES_SCHEMA, edges * 2)),
        reference_connected_components(edges),
    )


def test_factor_loadings_match_svd(spark, any_dir):
    series = (
        run_reference_sql(any_dir, "filled_returns")
        .to_pandas()
        .pivot(index="date", columns="symbol", values="filled")
    )
    factor = np.linalg.svd(
        (series - series.mean()) / series.std(), full_matrices=False
    )[0][:, 0]
    loadings = series.apply(lambda returns: np.corrcoef(returns, factor)[0, 1])
    loadings *= np.sign(loadings.sum())
    expected = [
        (symbol, loading, (loadings**2).mean()) for symbol, loading in loadings.items()
    ]
    assert_same_rows(
        collect_rows(queries.market_factor_loadings(spark, any_dir)), expected
    )


def test_vector_replication_does_not_grow_with_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr("closemark.operators.similarity._SMALL_TILE_BYTES", 1)
    matrix = np.random.default_rng(7).normal(size=(400, 64))
    matrix = np.vstack([matrix, matrix[:5]])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        pairs = find_similar_pairs(make_vectors_df(spark, matrix), 0.9)
        assert shuffled_rows(
            pairs
        ) <= 4 * spark.sparkContext.defaultParallelism**0.5 * len(matrix)
        assert_same_rows(pairs, brute_force_similar_pairs(matrix))
