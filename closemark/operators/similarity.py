"""Exact similarity search for pairs of unit vectors whose dot product meets a threshold.

A k-d tree over the top principal components partitions the space into cells, each split into tiles of bounded size.
Projection never increases distances, so tile pairs are pruned when their cells' bounding boxes are too far apart.
Each remaining tile pair is compared by matrix multiplication in a single task, which emits only the matches.

The input is scanned several times, so pass a stored table or a checkpointed DataFrame.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.operators.lookup import Lookup
from closemark.operators.vectors import as_matrix, as_vectors
from closemark.scratch import materialize
from closemark.session import SHUFFLE_PARTITIONS, run_in_parallel, create_local_df

TILE_BYTES = 64 * 1024 * 1024

# Cell boundaries are fitted on a sample. The sample affects pruning efficiency, never which pairs are found.
_SAMPLE_VECTORS = 4_096
_PROJECTION_DIRECTIONS = 12
_MAX_SPLITS = 10

_SMALL_TILE_BYTES = 4 * 1024 * 1024
_TILE_PAIRS_PER_CORE = 4
# Headroom so that a slightly oversized cell still fits in one tile.
_CELL_SLACK = 1.25
_PAIR_SCHEMA = "low_id string, high_id string, similarity double"
_EDGE_SCHEMA = "low_id string, high_id string"
_MIN_TILE_VECTORS = 2
_MAX_PRODUCT_ELEMENTS = 1 << 22
_DISTANCE_TOLERANCE = 1e-6


def find_similar_pairs(
    vectors_df: DataFrame, threshold: float, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return each pair of (``id``, ``vector``) rows that meets the threshold exactly once, with the lower ID first."""

    def compute_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_pair = pa.concat_batches(list(batches)).sort_by("id")
        for left, right, similarity in _iter_matches(tile_pair, threshold):
            low_ids, high_ids = (
                tile_pair["id"].take(select_fn(left, right))
                for select_fn in (np.minimum, np.maximum)
            )
            yield pa.record_batch(
                {
                    "low_id": low_ids,
                    "high_id": high_ids,
                    "similarity": np.minimum(similarity, 1.0),
                }
            )

    return _apply_to_tile_pairs(
        vectors_df, threshold, tile_bytes, compute_pairs, _PAIR_SCHEMA
    )


def build_similarity_edges(
    vectors_df: DataFrame, threshold: float, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return edges with the same connected components as :func:`find_similar_pairs`, without expanding cliques.

    Within each tile pair, every vector is linked to the lowest ID in its local component.
    """

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_pair = pa.concat_batches(list(batches)).sort_by("id")
        roots = np.arange(tile_pair.num_rows)
        for left, right, _ in _iter_matches(tile_pair, threshold):
            _union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "low_id": tile_pair["id"].take(roots[non_roots]),
                "high_id": tile_pair["id"].take(non_roots),
            }
        )

    return _apply_to_tile_pairs(
        vectors_df, threshold, tile_bytes, compute_edges, _EDGE_SCHEMA
    )


def _apply_to_tile_pairs(
    vectors_df: DataFrame,
    threshold: float,
    tile_bytes: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    spark = vectors_df.sparkSession
    vector_count, sample = run_in_parallel(
        spark,
        vectors_df.count,
        vectors_df.orderBy(F.xxhash64("id")).limit(_SAMPLE_VECTORS).toArrow,
    )
    if vector_count == 0:
        return create_local_df(spark, [], schema)

    sample = as_matrix(sample["vector"])
    tile_count = _tile_count(
        vector_count,
        sample[0].nbytes,
        tile_bytes,
        spark.sparkContext.defaultParallelism,
    )
    tile_capacity = min(
        math.ceil(_CELL_SLACK * vector_count / tile_count),
        _vectors_per_tile(tile_bytes, sample[0].nbytes),
    )
    depth = min((tile_count - 1).bit_length(), _MAX_SPLITS)
    projected_df = materialize(
        vectors_df.withColumn("place", _place(sample, depth)).select(
            "id", "vector", "place.*"
        )
    )
    tile_lookup = _find_candidate_tiles(
        projected_df, math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE, tile_capacity
    )
    replicated_df = tile_lookup.attach(projected_df).selectExpr(
        "id",
        "vector",
        "own_tiles[int(pmod(xxhash64(id), size(own_tiles)))] AS tile",
        "explode(near_tiles) AS other",
    )
    tile_pairs_df = replicated_df.selectExpr(
        "id",
        "vector",
        "tile",
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
    )
    # This stage is CPU-bound, so set the partition count explicitly to prevent size-based coalescing.
    num_partitions = min(SHUFFLE_PARTITIONS.of(spark), tile_count**2)
    return (
        tile_pairs_df.repartition(num_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(func, schema)
    )


def _place(sample: np.ndarray, depth: int) -> Column:
    """Return each vector's PCA ``coordinates`` and ``cell``. Cells split at the sample median of their highest-variance axis."""
    components = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2][
        :_PROJECTION_DIRECTIONS
    ].T
    split_axes = np.zeros(2**depth, int)
    split_values = np.zeros(2**depth)
    points_by_cell = {1: sample @ components}
    for cell in range(1, 2**depth):
        points = points_by_cell.pop(cell)
        if len(points):
            split_axes[cell] = points.std(axis=0).argmax()
            split_values[cell] = np.median(points[:, split_axes[cell]])
        above_split = points[:, split_axes[cell]] > split_values[cell]
        points_by_cell[2 * cell], points_by_cell[2 * cell + 1] = (
            points[~above_split],
            points[above_split],
        )

    @F.arrow_udf("cell long, coordinates array<double>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        coordinates = as_matrix(vectors) @ components
        cells = np.ones(len(vectors), np.int64)
        for _ in range(depth):
            cells = 2 * cells + (
                coordinates[np.arange(len(cells)), split_axes[cells]]
                > split_values[cells]
            )
        return pa.StructArray.from_arrays(
            [cells, as_vectors(coordinates)], ["cell", "coordinates"]
        )

    return assign_cells("vector")


def _vectors_per_tile(tile_bytes: int, vector_bytes: int) -> int:
    return max(tile_bytes // vector_bytes, _MIN_TILE_VECTORS)


def _tile_count(
    vector_count: int, vector_bytes: int, tile_bytes: int, cores: int
) -> int:
    """Choose the fewest tiles that keep all cores busy, since each vector is replicated to every candidate tile."""

    def count_tiles(size_bytes: int) -> int:
        return math.ceil(vector_count / _vectors_per_tile(size_bytes, vector_bytes))

    # The cell count is a power of two, and each cell has its own tile.
    target_tiles = 2 ** int(math.log2(2 * _TILE_PAIRS_PER_CORE * cores) / 2)
    return max(
        count_tiles(tile_bytes), min(target_tiles, count_tiles(_SMALL_TILE_BYTES))
    )


def _find_candidate_tiles(
    projected_df: DataFrame, max_distance: float, tile_capacity: int
) -> Lookup:
    """Map each cell to its own tiles and to those of all cells whose bounding box is within ``max_distance`` of its own.

    Only each cell's row count and bounding box are collected to the driver, and there are at most 1,024 cells.
    """
    coordinates = [
        F.coalesce(F.get("coordinates", axis), F.lit(0.0))
        for axis in range(_PROJECTION_DIRECTIONS)
    ]
    bounds = (F.array(*map(agg_fn, coordinates)) for agg_fn in (F.min, F.max))
    cells, sizes, mins, maxs = map(
        np.array,
        zip(*projected_df.groupBy("cell").agg(F.count("*"), *bounds).collect()),
    )
    tile_to_cell = np.repeat(np.arange(len(cells)), -(-sizes // tile_capacity))
    lookup_rows = []
    for cell_index, cell in enumerate(cells):
        gaps = np.maximum(mins - maxs[cell_index], mins[cell_index] - maxs).clip(0)
        is_near = np.linalg.norm(gaps, axis=1) <= max_distance
        own_tiles = np.flatnonzero(tile_to_cell == cell_index)
        near_tiles = np.flatnonzero(is_near[tile_to_cell])
        lookup_rows.append(
            {"cell": cell, "own_tiles": own_tiles, "near_tiles": near_tiles}
        )
    schema = "cell long, own_tiles array<long>, near_tiles array<long>"
    return Lookup(
        create_local_df(projected_df.sparkSession, lookup_rows, schema), ["cell"]
    )


def _iter_matches(
    tile_pair: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices and dot products for matches between two tiles, or within a tile paired with itself."""
    matrix = as_matrix(tile_pair["vector"])
    tile_ids = tile_pair["tile"].to_numpy()
    low_tile = tile_pair["low"][0].as_py()
    high_tile = tile_pair["high"][0].as_py()
    left_indices = np.flatnonzero(tile_ids == low_tile)
    right_indices = np.flatnonzero(tile_ids == high_tile)
    right_transposed = matrix[right_indices].T
    for left_chunk in np.array_split(
        left_indices,
        len(left_indices) * len(right_indices) // _MAX_PRODUCT_ELEMENTS + 1,
    ):
        dot_products = matrix[left_chunk] @ right_transposed
        row, column = np.nonzero(dot_products >= threshold)
        if low_tile == high_tile:
            upper_triangle = left_chunk[row] < right_indices[column]
            row = row[upper_triangle]
            column = column[upper_triangle]
        yield left_chunk[row], right_indices[column], dot_products[row, column]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each index pair in place (union-find). ``roots`` maps each row to its component's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
